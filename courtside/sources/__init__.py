"""Readers for the raw feeds and the first, typed layer built on them."""
