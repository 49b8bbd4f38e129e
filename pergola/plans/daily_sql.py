"""DuckDB reference queries for the :mod:`pergola.plans.daily` plans expressible in SQL."""

from pergola.plans.inputs_sql import UPSERTED_FLOWERS
from pergola.plans.neighbours_sql import CLASSIFIED_ARRIVALS

FLOWER_DAILY_FEATURES = UPSERTED_FLOWERS

FLOWER_BATCH_INFERENCE = f"""
SELECT arrival_id, variety AS true_label, prediction, arrival_id = max(arrival_id) OVER () AS is_newest
FROM {CLASSIFIED_ARRIVALS}
"""
