"""DuckDB reference queries for :mod:`pergola.plans.exploration`."""

from itertools import combinations

from pergola.domain import flowers, wines
from pergola.plans.inputs_sql import (
    DISTINCT_WINE_ARRIVALS,
    MOMENTS,
    QUARTILES,
    WITH_SAMPLES,
    finite_values,
    unpivot_measures,
    quantile,
    utc_day,
)
from pergola.sources.tables import SCHEMAS

_NUMERIC_COLUMNS = (*wines.MEASURES, wines.LABEL)
_MEASURE_VALUES = finite_values("wine_assays", wines.MEASURES, "winery_id, quality,")
_FLOWER_VALUES = finite_values(
    "flower_history", flowers.MEASUREMENT_COLUMNS, "variety,"
)

_CLASS_COUNTS = """(
    SELECT column_name, class_value, count(*) AS n
    FROM (SELECT 'wine_type' AS column_name, wine_type AS class_value FROM wine_assays
          UNION ALL SELECT 'quality', quality::VARCHAR FROM wine_assays
          UNION ALL SELECT 'variety', variety FROM flower_history)
    WHERE class_value IS NOT NULL GROUP BY ALL
)"""


def _correlations_sql(table: str) -> str:
    values_sql = unpivot_measures(table, _NUMERIC_COLUMNS, "row_id,")
    return f"""(
    SELECT column_a, column_b, coalesce(n, 0) AS n, correlation
    FROM unnest({list(_NUMERIC_COLUMNS)}) AS firsts(column_a)
    JOIN unnest({list(_NUMERIC_COLUMNS)}) AS seconds(column_b) ON true
    LEFT JOIN (
        SELECT a.measure AS column_a, b.measure AS column_b, count(*) AS n,
               if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
                   AS correlation
        FROM {values_sql} a JOIN {values_sql} b USING (row_id)
        WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY ALL
    ) USING (column_a, column_b)
)"""


def _pair_grid_sql(table: str, measures: tuple[str, ...], label_column: str) -> str:
    return f"""
WITH cells AS (
    SELECT *, min(value) OVER own AS low, (max(value) OVER own - min(value) OVER own) / 100 AS width,
           if(width = 0, 1, least(floor((value - low) / width) + 1, 100))::INTEGER AS cell
    FROM {finite_values(table, measures, f"row_id, {label_column},")} WINDOW own AS (PARTITION BY measure))
SELECT measure_a, measure_b, a.{label_column}, a.cell AS cell_a, b.cell AS cell_b, count(*) AS n
FROM (VALUES {", ".join(map(str, combinations(measures, 2)))}) AS pairs(measure_a, measure_b)
JOIN cells a ON a.measure = measure_a JOIN cells b ON b.measure = measure_b AND b.row_id = a.row_id
WHERE a.{label_column} IS NOT NULL GROUP BY ALL
"""


def _density_curves_sql(values_sql: str, label_column: str) -> str:
    return f"""
WITH curves AS (
    SELECT {label_column}, measure, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS low, max(value) AS high
    FROM {values_sql} GROUP BY ALL HAVING min(value) < max(value)
), points AS (
    SELECT *, low - 2 * h + (point_no - 1) * (high - low + 4 * h) / 99 AS x
    FROM (SELECT *, unnest(range(1, 101))::INTEGER AS point_no FROM curves))
SELECT {label_column}, measure, point_no, x, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS estimate
FROM points JOIN {values_sql} USING ({label_column}, measure) GROUP BY ALL
"""


WINE_DESCRIBE = f"""
SELECT column_name, {MOMENTS}, {QUARTILES}
FROM unnest({list(_NUMERIC_COLUMNS)}) AS wanted(column_name)
LEFT JOIN {finite_values("wine_assays", _NUMERIC_COLUMNS)} ON measure = column_name GROUP BY column_name
"""

CATEGORICAL_DESCRIBE = f"""
SELECT column_name, coalesce(sum(c.n), 0)::BIGINT AS n, count(class_value) AS n_distinct,
       first(class_value ORDER BY c.n DESC, class_value) AS top_value, coalesce(max(c.n), 0) AS top_count
FROM unnest(['wine_type', 'variety']) AS wanted(column_name) LEFT JOIN {_CLASS_COUNTS} c USING (column_name)
GROUP BY column_name
"""

CLASS_VALUE_COUNTS = f"""
SELECT *, n / sum(n) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, class_value) AS place
FROM {_CLASS_COUNTS}
"""

NULL_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS column_type,
       count(*) AS n_rows,
       count({field.name}) FILTER (typeof({field.name}) <> 'DOUBLE' OR NOT isnan(try_cast({field.name} AS DOUBLE)))
           AS n_filled,
       n_rows - n_filled AS n_missing
FROM {table}"""
    for table in ("wine_assays", "flower_history")
    for field in SCHEMAS[table]
)

WINE_QUANTILES = " UNION ALL ".join(
    f"""
SELECT measure, {percentile} AS percent_point, count(*) AS n, {quantile(percentile / 100, "v.value")} AS value
FROM {_MEASURE_VALUES} v GROUP BY measure"""
    for percentile in (20, 25, 40, 50, 60, 75, 80)
)

WINE_CORRELATION_MATRIX = f"SELECT * FROM {_correlations_sql('wine_assays')}"

REDUNDANT_MEASURES = f"""{WITH_SAMPLES}
SELECT column_a AS measure,
       first(column_b ORDER BY strength DESC, column_b) FILTER (is_partner) AS partner,
       first(r ORDER BY strength DESC, column_b) FILTER (is_partner) AS correlation,
       max(r) FILTER (column_b = 'quality') AS label_correlation
FROM (SELECT column_a, column_b, correlation AS r, round(abs(correlation), 9) AS strength,
             column_b NOT IN (column_a, 'quality') AND correlation IS NOT NULL AS is_partner
      FROM {_correlations_sql("samples")})
WHERE column_a <> 'quality' GROUP BY column_a
"""

WINERY_STATISTICS = f"""
SELECT winery_id, measure, {MOMENTS}, {quantile(0.5)} AS median FROM {_MEASURE_VALUES} GROUP BY winery_id, measure
"""

STATISTICS_PER_COMMIT = f"""
WITH dated AS (SELECT *, {utc_day("created_at")} AS day FROM {DISTINCT_WINE_ARRIVALS} WHERE created_at IS NOT NULL)
SELECT commit_day, measure, {MOMENTS}
FROM (SELECT DISTINCT day AS commit_day FROM dated)
JOIN {unpivot_measures("dated", wines.MEASURES, "day,")} ON day <= commit_day
GROUP BY commit_day, measure
"""

MEASURE_MEANS_BY_QUALITY = f"""
SELECT quality, measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std
FROM {_MEASURE_VALUES} WHERE quality IS NOT NULL GROUP BY ALL
"""

WINE_QUARTILES_BY_QUALITY = f"""
SELECT quality, measure, count(*) AS n, min(value) AS min_value, {QUARTILES}, max(value) AS max_value
FROM {_MEASURE_VALUES} WHERE quality IS NOT NULL GROUP BY quality, measure
"""

FLOWER_PROFILE = f"""
SELECT 'all' AS grouping_level, NULL::VARCHAR AS variety, measure, {MOMENTS}, {QUARTILES}
FROM {_FLOWER_VALUES} GROUP BY measure
UNION ALL
SELECT 'variety', variety, measure, {MOMENTS}, {QUARTILES}
FROM {_FLOWER_VALUES} WHERE variety IS NOT NULL GROUP BY variety, measure
"""

WINE_BOX_STATS = f"""
WITH boxes AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT measure, {QUARTILES} FROM {_MEASURE_VALUES} GROUP BY measure))
SELECT measure, q1, median, q3,
       min(value) FILTER (value BETWEEN low AND high) AS whisker_low,
       max(value) FILTER (value BETWEEN low AND high) AS whisker_high,
       count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above
FROM boxes JOIN {_MEASURE_VALUES} USING (measure) GROUP BY ALL
"""

WINE_HISTOGRAMS = f"""
WITH axes AS (
    SELECT *, if(low = high, 1, greatest(
               ceil(log2(total) + 1),
               if(q1 = q3, 0, ceil((high - low) / (2 * (q3 - q1) / pow(total, 1 / 3))))))::BIGINT AS n_bins,
           (high - low) / n_bins AS width
    FROM (SELECT measure, count(*) AS total, min(value) AS low, max(value) AS high, {QUARTILES}
          FROM {finite_values("wine_assays", _NUMERIC_COLUMNS)} GROUP BY measure)
), binned AS (
    SELECT *, if(width = 0, 1, least(floor((value - low) / width) + 1, n_bins))::BIGINT AS bin
    FROM axes JOIN {finite_values("wine_assays", _NUMERIC_COLUMNS)} USING (measure))
SELECT measure AS column_name, bin, n_bins, low + (bin - 1) * width AS lower_edge, count(*) AS n, q1, median, q3
FROM binned GROUP BY ALL
"""

MEASURE_PAIR_GRID = _pair_grid_sql("wine_assays", wines.MEASURES, wines.LABEL)

FLOWER_PAIR_GRID = _pair_grid_sql(
    "flower_history", flowers.MEASUREMENT_COLUMNS, flowers.LABEL_COLUMN
)

WINE_DENSITY_CURVES = _density_curves_sql(_MEASURE_VALUES, wines.LABEL)

FLOWER_DENSITY_CURVES = _density_curves_sql(_FLOWER_VALUES, flowers.LABEL_COLUMN)
