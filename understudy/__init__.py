"""Understudy: clean, anonymise, synthesise and score tabular data on Spark."""

__version__ = "0.1.0"
