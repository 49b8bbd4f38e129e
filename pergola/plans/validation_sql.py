"""DuckDB SQL equivalents of the queries in :mod:`pergola.plans.validation`."""

from pergola.domain import flowers, wines
from pergola.plans.inputs_sql import (
    DISTINCT_WINE_ARRIVALS,
    FLOWER_FAILS_VALIDATION,
    FLOWER_OUT_OF_RANGE,
    MEASURES,
    format_each,
)

_VIOLATES_RULE = "((value < min_value AND NOT isnan(min_value)) OR (value > max_value AND NOT isnan(max_value)))"


def _non_nan_values_sql(table: str) -> str:
    return f"(SELECT * FROM (UNPIVOT {table} ON {MEASURES} INTO NAME measure VALUE value) WHERE NOT isnan(value))"


FLOWER_EXPECTATIONS = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, {min_value}::DOUBLE AS min_value, {max_value}::DOUBLE AS max_value,
       count(*) FILTER (NOT isnan({name})) AS n_checked, count(*) - n_checked AS n_missing,
       count(*) FILTER ({FLOWER_OUT_OF_RANGE[name]}) AS n_failed, n_failed = 0 AS success
FROM flower_history""" for name, (min_value, max_value) in flowers.VALID_RANGES.items())

RULE_TABLE_VALIDATION = f"""
WITH results AS (
    SELECT rule_id, suite_name, trim(column_name, ' ') IN {wines.MEASURES} AS is_known,
           count(value) AS n_checked, count(*) FILTER ({_VIOLATES_RULE}) AS n_failed
    FROM range_rules LEFT JOIN {_non_nan_values_sql(DISTINCT_WINE_ARRIVALS)} ON measure = trim(column_name, ' ')
    GROUP BY ALL)
SELECT rule_id, suite_name,
       CASE WHEN NOT is_known THEN 'unknown_column' WHEN n_failed = 0 THEN 'passed' ELSE 'failed' END AS status,
       n_checked, n_failed, bool_and(is_known AND n_failed = 0) OVER (PARTITION BY suite_name) AS suite_passed
FROM results
"""

DERIVED_EXPECTATIONS = """
WITH writes AS (SELECT *, written_at = min(written_at) OVER () AS is_first FROM wine_feature_writes)""" + format_each(
    """
SELECT '{0}' AS column_name, min_value, max_value, count({0}) AS n_checked,
       count(*) FILTER ({0} NOT BETWEEN min_value AND max_value) AS n_failed, n_failed = 0 AS success
FROM (SELECT min({0}) AS min_value, max({0}) AS max_value FROM writes WHERE is_first)
LEFT JOIN writes ON NOT is_first GROUP BY min_value, max_value""",
    wines.BINNED_COLUMNS,
    " UNION ALL ",
)

_FAILED_COLUMN_NAMES = ", ".join(
    f"if(bool_or({condition}), '{name}', NULL)"
    for name, condition in FLOWER_OUT_OF_RANGE.items()
)

STRICT_BATCH_GATE = f"""
SELECT batch_id, count(*) AS n_rows, count(*) FILTER ({FLOWER_FAILS_VALIDATION}) AS n_failed,
       list_sort(list_distinct([{_FAILED_COLUMN_NAMES}])) AS failed_columns, n_failed = 0 AS accepted
FROM (SELECT DISTINCT * FROM flower_arrivals) GROUP BY batch_id
"""

QUARANTINE_ROWS = f"""
WITH broken AS (
    SELECT row_id, list(rule_id ORDER BY rule_id) AS rules
    FROM {_non_nan_values_sql("wine_assays")} JOIN range_rules ON measure = trim(column_name, ' ')
    WHERE suite_name = 'intake' AND {_VIOLATES_RULE} GROUP BY row_id)
SELECT row_id, if(rules IS NULL, 'accepted', 'quarantine') AS destination, coalesce(rules, []) AS broken_rules
FROM wine_assays LEFT JOIN broken USING (row_id)
"""
