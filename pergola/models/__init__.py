"""Classifiers: nearest neighbours, random forests and multiclass gradient boosting.

A fitted model consists of a DataFrame and a few parameters, and is saved as Parquet.
"""
