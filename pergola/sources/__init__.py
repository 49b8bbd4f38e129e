"""Readers for input tables, CSV files and small literal DataFrames."""
