"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries are deliberately naive: they sort entire columns and compare all pairs.
They are used to validate the Spark plans on small tables and share no logic with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pergola.domain import flowers, wines

MEASURES = ", ".join(wines.MEASURES)
FEATURES = ", ".join(wines.FEATURE_COLUMNS)
FLOWER_MEASURES = ", ".join(flowers.MEASUREMENT_COLUMNS)


def format_each(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def all_finite(columns: Sequence[str]) -> str:
    return "(" + format_each("coalesce(isfinite({0}), false)", columns, " AND ") + ")"


def unpivot_measures(table: str, columns: Sequence[str], id_columns: str = "") -> str:
    """Build a subquery that unpivots ``columns`` into ``measure`` and ``value``.

    Non-finite values become null. ``id_columns`` lists the columns to retain and, if given,
    must end with a comma.
    """
    select_template = f"SELECT {id_columns} '{{0}}' AS measure, if(isfinite({{0}}), {{0}}::DOUBLE, NULL) AS value FROM {table}"
    return "(" + format_each(select_template, columns, " UNION ALL ") + ")"


def finite_values(table: str, columns: Sequence[str], id_columns: str = "") -> str:
    return f"(SELECT * FROM {unpivot_measures(table, columns, id_columns)} WHERE value IS NOT NULL)"


def quantile(p: float, column: str = "value") -> str:
    """Build an aggregate expression for the exact quantile, interpolated as ``a + f * (b - a)``."""
    position = f"({p}::DOUBLE * (count({column}) - 1))"
    sorted_values = f"list_sort(list({column}) FILTER ({column} IS NOT NULL))"
    lower, upper = (
        f"{sorted_values}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"


def is_test(key: str, test_fraction: float = 0.2) -> str:
    return f"(('0x' || substr(md5('7:' || {key}::VARCHAR), 1, 8))::BIGINT / 4294967296::DOUBLE < {test_fraction}::DOUBLE)"


def utc_day(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


QUARTILES = f"{quantile(0.25)} AS q1, {quantile(0.5)} AS median, {quantile(0.75)} AS q3"

MOMENTS = (
    "count(value) AS n, avg(value) AS mean, min(value) AS min_value, max(value) AS max_value,"
    " stddev_samp(value) AS std"
)

IS_COMPLETE_WINE = (
    f"(wine_type IS NOT NULL AND quality IS NOT NULL AND {all_finite(wines.MEASURES)})"
)

IS_INSIDE_FENCES = format_each(
    "{0} > (SELECT lower_fence FROM fences WHERE measure = '{0}')"
    " AND {0} < (SELECT upper_fence FROM fences WHERE measure = '{0}')",
    wines.MEASURES,
    " AND ",
)

WITH_SAMPLES = f"""
WITH distinct_wines AS (
    SELECT min(row_id) AS row_id, wine_type, {MEASURES}, quality, count(*) AS n_copies
    FROM wine_assays WHERE {IS_COMPLETE_WINE} GROUP BY ALL
), fences AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT measure, {quantile(0.25)} AS q1, {quantile(0.75)} AS q3
          FROM {finite_values("distinct_wines", wines.MEASURES)} GROUP BY measure)
), samples AS (
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS wine_key, * FROM distinct_wines WHERE {IS_INSIDE_FENCES}
), cuts AS (
    SELECT measure, {quantile(0.2)} AS q20, {quantile(0.4)} AS q40, {quantile(0.6)} AS q60, {quantile(0.8)} AS q80
    FROM {finite_values("samples", wines.BINNED_COLUMNS)} GROUP BY measure
)"""

ENCODED_FEATURES = "if(wine_type = 'red', 1, 2)::BIGINT AS wine_type, " + format_each(
    "if(isfinite({0}), (SELECT 1 + ({0} > q40)::BIGINT + ({0} > q60)::BIGINT + ({0} > q80)::BIGINT"
    " FROM cuts WHERE measure = '{0}'), NULL) AS {0}",
    wines.BINNED_COLUMNS,
)

DISTINCT_WINE_ARRIVALS = "(SELECT DISTINCT * FROM wine_arrivals)"

CURRENT_WINES = """(
    SELECT * FROM wine_feature_writes
    QUALIFY row_number() OVER (PARTITION BY wine_key ORDER BY written_at DESC, write_id DESC) = 1
)"""

HAS_FEATURES = format_each("{0} IS NOT NULL", wines.FEATURE_COLUMNS, " AND ")

STORED_FLOWERS = f"""(
    SELECT * FROM flower_history WHERE {all_finite(flowers.MEASUREMENT_COLUMNS)}
    QUALIFY row_number() OVER (PARTITION BY {FLOWER_MEASURES} ORDER BY row_id DESC) = 1
)"""

FLOWER_OUT_OF_RANGE = {
    name: f"coalesce(NOT isnan({name}) AND {name} NOT BETWEEN {low}::DOUBLE AND {high}::DOUBLE, false)"
    for name, (low, high) in flowers.VALID_RANGES.items()
}

FLOWER_FAILS_VALIDATION = "(" + " OR ".join(FLOWER_OUT_OF_RANGE.values()) + ")"


def _parsed_log_sql(log_table: str) -> str:
    parsed_time = "try_strptime(logged_at, '%m/%d/%Y, %H:%M:%S')"
    validated_time = f"if(strftime({parsed_time}, '%m/%d/%Y, %H:%M:%S') = logged_at, {parsed_time}, NULL)"
    return f"(SELECT DISTINCT *, timezone('UTC', {validated_time}) AS logged_time, {validated_time}::DATE AS log_day FROM {log_table})"


WINE_LOG_ENTRIES = _parsed_log_sql("wine_prediction_log")
FLOWER_LOG_ENTRIES = _parsed_log_sql("flower_prediction_log")
HAS_OUTCOME = "true_label IS NOT NULL AND prediction IS NOT NULL"


def classification_report_sql(predictions_sql: str) -> str:
    """Build classification report SQL from a subquery with ``model_id``, ``true_label`` and ``prediction``."""
    return f"""(
    WITH outcomes AS {predictions_sql},
    classes AS (SELECT model_id, true_label AS class FROM outcomes UNION SELECT model_id, prediction FROM outcomes),
    tallies AS (
        SELECT model_id, class, count(*) FILTER (true_label = class) AS support,
               count(*) FILTER (prediction = class) AS predicted,
               count(*) FILTER (true_label = class AND prediction = class) AS correct
        FROM classes JOIN outcomes USING (model_id) GROUP BY ALL),
    scores AS (
        SELECT *, if(predicted = 0, 0, correct / predicted) AS p, if(support = 0, 0, correct / support) AS r,
               if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
        FROM tallies)
    SELECT model_id, class::VARCHAR AS report_line, p AS precision_score, r AS recall_score, f AS f1_score, support
    FROM scores
    UNION ALL SELECT model_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores GROUP BY 1
    UNION ALL SELECT model_id, 'weighted avg', {format_each("sum({0} * support) / sum(support)", "prf")},
                     sum(support)::BIGINT FROM scores GROUP BY 1
    UNION ALL SELECT model_id, 'accuracy', {format_each("sum(correct) / sum(support)", "prf")},
                     sum(support)::BIGINT FROM scores GROUP BY 1
)"""


# The flower table after the backfill and the daily job.
UPSERTED_FLOWERS = f"""
SELECT * FROM (
    SELECT {FLOWER_MEASURES}, variety, 'history' AS origin, row_id AS origin_id FROM flower_history
    UNION ALL
    SELECT {FLOWER_MEASURES}, variety, 'arrival', arrival_id FROM flower_arrivals
    WHERE batch_id NOT IN (SELECT batch_id FROM flower_arrivals WHERE {FLOWER_FAILS_VALIDATION}))
WHERE {all_finite(flowers.MEASUREMENT_COLUMNS)}
QUALIFY row_number() OVER (PARTITION BY {FLOWER_MEASURES} ORDER BY origin = 'arrival' DESC, origin_id DESC) = 1
"""
