"""Keyed tables, views, training snapshots and models, stored as Parquet directories under one root.

Data is never overwritten. Each write goes to a new directory and becomes visible once a small JSON
commit record references it, so a job that fails midway leaves the previous state readable.
"""

from pergola.store.feature_store import FeatureStore
from pergola.store.files import ConcurrentWriteError, NotFoundError
from pergola.store.tables import KeyedTable, TableSpec
from pergola.store.views import FeatureView, ViewSpec

__all__ = [
    "ConcurrentWriteError",
    "FeatureStore",
    "FeatureView",
    "KeyedTable",
    "NotFoundError",
    "TableSpec",
    "ViewSpec",
]
