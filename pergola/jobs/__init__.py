"""Scheduled jobs. Each takes a feature store and its input data, and is safe to rerun."""
