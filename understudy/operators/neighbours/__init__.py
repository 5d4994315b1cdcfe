"""Exact nearest-neighbour search between two tables, without a cross join."""
