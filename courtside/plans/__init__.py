"""Plans that compose the operators into whole jobs: the warehouse build,
incremental loads and table publication."""
