"""courtside: a Spark-native basketball analytics warehouse.

Raw league feeds (season catalogue, fixtures, match headers, box scores,
play-by-play and shot charts) become typed, conformed tables; the event
sequence is cut into possessions and lineup stints; facts, season
aggregates and serving queries are built on top.  Every step is a
DataFrame function, so Catalyst plans the whole chain.
"""

__all__ = ["jobs"]
