"""Readers and writers: CSV files, data models, descriptions, the warehouse and its run log."""
