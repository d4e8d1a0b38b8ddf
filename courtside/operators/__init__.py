"""Operators that turn staged feeds into conformed tables, sequences, facts and aggregates."""
