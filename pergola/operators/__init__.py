"""Generic DataFrame operators, independent of any particular dataset.

Apart from sketch-based estimates, no result depends on row order or partitioning. No operator collects
an unbounded group into one task, because keys can be skewed: a single key may hold a third of a table.
"""
