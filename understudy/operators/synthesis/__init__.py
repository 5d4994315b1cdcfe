"""Learn a table's description and sample synthetic rows from it."""
