"""DuckDB SQL equivalents of the queries in :mod:`pergola.plans.preparation`."""

from pergola.domain import wines
from pergola.plans.inputs_sql import (
    DISTINCT_WINE_ARRIVALS,
    ENCODED_FEATURES,
    IS_COMPLETE_WINE,
    MEASURES,
    MOMENTS,
    WITH_SAMPLES,
    finite_values,
)

WINE_BACKFILL = (
    f"{WITH_SAMPLES} SELECT wine_key, {ENCODED_FEATURES}, quality FROM samples"
)

DROP_INCOMPLETE_DUPLICATES = f"{WITH_SAMPLES} SELECT * FROM distinct_wines"

OUTLIER_FENCES = f"""{WITH_SAMPLES}, sides AS (
    SELECT *, value <= lower_fence AS is_low, value >= upper_fence AS is_high,
           count(*) FILTER (value <= lower_fence OR value >= upper_fence) OVER (PARTITION BY row_id) AS n_outside
    FROM {finite_values("distinct_wines", wines.MEASURES, "row_id,")} JOIN fences USING (measure))
SELECT measure, q1, q3, lower_fence, upper_fence, count(*) FILTER (is_low) AS n_low,
       count(*) FILTER (is_high) AS n_high, count(*) FILTER ((is_low OR is_high) AND n_outside = 1) AS n_only
FROM sides GROUP BY ALL
"""

CLEANING_FUNNEL = f"""{WITH_SAMPLES}, fates AS (
    SELECT winery_id,
           CASE WHEN NOT {IS_COMPLETE_WINE} THEN 'incomplete'
                WHEN row_id NOT IN (SELECT row_id FROM distinct_wines) THEN 'duplicate'
                WHEN row_id NOT IN (SELECT row_id FROM samples) THEN 'outlier'
                ELSE 'kept' END AS fate
    FROM wine_assays)
SELECT winery_id, count(*) AS n_rows, count(*) FILTER (fate = 'incomplete') AS n_incomplete,
       count(*) FILTER (fate = 'duplicate') AS n_duplicate, count(*) FILTER (fate = 'outlier') AS n_outlier,
       count(*) FILTER (fate = 'kept') AS n_kept
FROM fates GROUP BY winery_id
"""

WINE_SAMPLES_TABLE = f"{WITH_SAMPLES} SELECT wine_key, row_id, {MEASURES} FROM samples"

TABLE_STATISTICS = f"""{WITH_SAMPLES}
SELECT measure, {MOMENTS}
FROM unnest({list(wines.MEASURES)}) AS wanted(measure)
LEFT JOIN {finite_values("samples", wines.MEASURES)} USING (measure) GROUP BY measure
"""

DENSE_KEYS = f"""
SELECT arrival_id, created_at, row_number() OVER (ORDER BY created_at NULLS LAST, arrival_id) - 1 AS dense_key
FROM {DISTINCT_WINE_ARRIVALS}
"""

BIN_CUT_POINTS = f"{WITH_SAMPLES} SELECT * FROM cuts"

BIN_WITH_SAVED_CUTS = f"{WITH_SAMPLES} SELECT arrival_id, {ENCODED_FEATURES} FROM {DISTINCT_WINE_ARRIVALS}"

BIN_OCCUPANCY = f"""{WITH_SAMPLES}, binned AS (
    SELECT is_sample, measure, 1 + (value > q40)::BIGINT + (value > q60)::BIGINT + (value > q80)::BIGINT AS bin
    FROM (FROM {finite_values("samples", wines.BINNED_COLUMNS, "true AS is_sample,")}
          UNION ALL FROM {finite_values(DISTINCT_WINE_ARRIVALS, wines.BINNED_COLUMNS, "false AS is_sample,")})
    JOIN cuts USING (measure)
), counts AS (
    SELECT measure, bin, count(*) FILTER (is_sample) AS n_samples, count(*) FILTER (NOT is_sample) AS n_arrivals
    FROM (SELECT measure, unnest(range(1, 5)) AS bin FROM cuts) LEFT JOIN binned USING (measure, bin) GROUP BY ALL)
SELECT *, n_samples / nullif(sum(n_samples) OVER own, 0) AS sample_share,
       n_arrivals / nullif(sum(n_arrivals) OVER own, 0) AS arrival_share
FROM counts WINDOW own AS (PARTITION BY measure)
"""
