"""DuckDB batch queries that reproduce the final results of :mod:`pergola.plans.streams`."""

from pergola.domain import flowers, wines
from pergola.plans.inputs_sql import (
    CURRENT_WINES,
    DISTINCT_WINE_ARRIVALS,
    FLOWER_FAILS_VALIDATION,
    FLOWER_MEASURES,
    HAS_OUTCOME,
    MOMENTS,
    WINE_LOG_ENTRIES,
    all_finite,
    finite_values,
)
from pergola.plans.neighbours_sql import CLASSIFIED_ARRIVALS

STREAM_FEATURE_UPSERT = f"SELECT * FROM {CURRENT_WINES}"

STREAM_FLOWER_INGEST = f"""
SELECT {FLOWER_MEASURES}, arrival_id, variety FROM flower_arrivals
WHERE {all_finite(flowers.MEASUREMENT_COLUMNS)} AND NOT {FLOWER_FAILS_VALIDATION}
QUALIFY row_number() OVER (PARTITION BY {FLOWER_MEASURES} ORDER BY arrival_id DESC) = 1
"""

STREAM_FLOWER_SCORES = f"SELECT arrival_id, created_at, variety AS true_label, prediction FROM {CLASSIFIED_ARRIVALS}"

STREAM_MONITOR_CONFUSION = f"""
SELECT log_day, true_label, prediction, count(*) AS n FROM {WINE_LOG_ENTRIES}
WHERE log_day IS NOT NULL AND {HAS_OUTCOME} GROUP BY ALL
"""

STREAM_TABLE_STATISTICS = f"""
SELECT measure, {MOMENTS} FROM {finite_values(DISTINCT_WINE_ARRIVALS, wines.MEASURES)} GROUP BY measure
"""
