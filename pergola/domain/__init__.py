"""Column names and constants for the wine and flower datasets."""
