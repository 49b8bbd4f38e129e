"""DuckDB SQL equivalents of the queries in :mod:`pergola.plans.storage`."""

from pergola.domain import flowers
from pergola.plans.inputs_sql import (
    CURRENT_WINES,
    FEATURES,
    FLOWER_FAILS_VALIDATION,
    FLOWER_MEASURES,
    HAS_FEATURES,
    STORED_FLOWERS,
    WITH_SAMPLES,
    all_finite,
    is_test,
    utc_day,
)

FLOWER_BACKFILL = f"SELECT {FLOWER_MEASURES}, row_id, variety, NOT {FLOWER_FAILS_VALIDATION} AS in_range FROM {STORED_FLOWERS}"

FEATURE_UPSERT_LATEST = f"""
SELECT * FROM {CURRENT_WINES}
JOIN (SELECT wine_key, count(*) AS n_writes FROM wine_feature_writes GROUP BY wine_key) USING (wine_key)
"""

FEATURE_UPSERT_DAILY = f"""
WITH dated AS (
    SELECT wine_key, {utc_day("written_at")} = max({utc_day("written_at")}) OVER () AS today FROM wine_feature_writes
), outcomes AS (
    SELECT wine_key, CASE WHEN bool_and(today) THEN 'inserted' WHEN bool_or(today) THEN 'updated' ELSE 'kept' END
               AS outcome
    FROM dated GROUP BY wine_key)
SELECT wine_key, write_id, {FEATURES}, quality, outcome FROM {CURRENT_WINES} JOIN outcomes USING (wine_key)
"""

KEYED_TABLE_VERSIONS = f"""
SELECT 'flowers' AS table_name, 1 AS table_version, {list(flowers.MEASUREMENT_COLUMNS)} AS primary_key, count(*) AS n_rows
FROM {STORED_FLOWERS}
UNION ALL
SELECT 'flowers', 2, {list(flowers.MEASUREMENT_COLUMNS)}, count(*)
FROM (SELECT {FLOWER_MEASURES} FROM flower_history UNION SELECT {FLOWER_MEASURES} FROM flower_arrivals)
WHERE {all_finite(flowers.MEASUREMENT_COLUMNS)}
UNION ALL
SELECT 'wine_features', 1, ['wine_key'], count(DISTINCT wine_key) FROM wine_feature_writes
"""

FLOWER_KEY_CONFLICTS = f"""
SELECT {FLOWER_MEASURES}, count(*) AS n_rows, list_sort(list_distinct(list(own.variety))) AS varieties,
       kept.variety AS kept_variety,
       count(own.variety) FILTER (own.variety IS DISTINCT FROM kept.variety) AS n_overruled
FROM flower_history own JOIN {STORED_FLOWERS} kept USING ({FLOWER_MEASURES})
GROUP BY ALL HAVING count(DISTINCT own.variety) > 1
"""

FEATURE_HEAD_TAIL = " UNION ALL ".join(
    f"""
SELECT '{side}' AS side, row_number() OVER (ORDER BY wine_key)::INTEGER AS place, wine_key, {FEATURES}, quality
FROM (SELECT * FROM {CURRENT_WINES} ORDER BY wine_key {direction} LIMIT 5)"""
    for side, direction in (("head", "ASC"), ("tail", "DESC"))
)

FEATURE_VIEW_READ = f"""
SELECT wine_key, [{FEATURES}]::DOUBLE[] AS features, quality AS true_label,
       {HAS_FEATURES} AND quality IS NOT NULL AS trainable
FROM {CURRENT_WINES}
"""

TRAIN_TEST_SPLIT = f"""
SELECT wine_key, if({is_test("wine_key")}, 'test', 'train') AS split, {FEATURES}, quality FROM {CURRENT_WINES}
"""

TRAINING_SNAPSHOT_WRITE = WITH_SAMPLES + " UNION ALL ".join(
    f"""
SELECT '{view}' AS view_name, {fraction}::DOUBLE AS test_share, count(*) AS n_rows,
       count(*) FILTER (NOT {is_test(key, fraction)}) AS n_train, count(*) FILTER ({is_test(key, fraction)}) AS n_test
FROM {source}"""
    for view, source, key, fraction in (
        ("wine_samples", "samples", "wine_key", 0.0001),
        ("wine_features", CURRENT_WINES, "wine_key", 0.2),
        ("flowers", STORED_FLOWERS, "row_id", 0.2),
    )
)

SNAPSHOT_CLEANUP = """
SELECT view_name, view_version, count(*) AS n_before, count(*) FILTER (listed) AS n_deleted,
       count(*) FILTER (NOT listed) AS n_left, coalesce(sum(n_bytes) FILTER (listed), 0)::BIGINT AS bytes_freed
FROM (SELECT *, view_version = 1 AND view_name IN ('wine_samples', 'wine_features', 'flowers') AS listed
      FROM training_snapshots)
GROUP BY view_name, view_version
"""

SNAPSHOT_RETENTION = """
SELECT snapshot_id, view_name, view_version,
       row_number() OVER (ORDER BY created_at DESC, snapshot_id DESC) <= 100 AS kept
FROM training_snapshots
"""
