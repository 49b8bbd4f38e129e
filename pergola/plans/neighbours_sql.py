"""Brute-force DuckDB SQL equivalents of the queries in :mod:`pergola.plans.neighbours`."""

from pergola.domain import flowers, wines
from pergola.plans.inputs_sql import (
    CURRENT_WINES,
    UPSERTED_FLOWERS,
    HAS_FEATURES,
    STORED_FLOWERS,
    all_finite,
    format_each,
    is_test,
    classification_report_sql,
)


def _nearest_neighbours_sql(
    queries: str, candidates: str, features: tuple[str, ...], k: int
) -> str:
    """Build SQL for each query's k nearest candidates, with rank (``place``), ``id``, ``label`` and distance."""
    squared_distance = format_each("(q.{0} - p.{0}) * (q.{0} - p.{0})", features, " + ")
    return f"""(
    SELECT query, generate_subscripts(nearest, 1)::INTEGER AS place, unnest(nearest, recursive := true)
    FROM (SELECT q.query, min_by({{'id': p.id, 'label': p.label, 'distance': sqrt({squared_distance})}},
                               (round({squared_distance}, 9), p.id), {k}) AS nearest
          FROM {queries} q JOIN {candidates} p ON true GROUP BY q.query)
)"""


_LABELLED_FLOWERS = f"(SELECT *, row_id AS id, variety AS label FROM {STORED_FLOWERS} WHERE variety IS NOT NULL)"
_NEW_FLOWERS = f"(SELECT DISTINCT *, arrival_id AS query FROM flower_arrivals WHERE {all_finite(flowers.MEASUREMENT_COLUMNS)})"
_TEST_FLOWERS = (
    f"(SELECT *, row_id AS query FROM {_LABELLED_FLOWERS} WHERE {is_test('row_id')})"
)
_TRAIN_FLOWERS = f"(SELECT * FROM {_LABELLED_FLOWERS} WHERE NOT {is_test('row_id')})"
_WINES = f"(SELECT *, wine_key AS query, wine_key AS id, quality AS label FROM {CURRENT_WINES} WHERE {HAS_FEATURES})"


def _flower_predictions_sql(queries: str, candidates: str) -> str:
    """Build SQL for 2-NN predictions. Two neighbours agree or tie, so take the first label in code point order."""
    return f"""(
    SELECT * FROM {queries}
    LEFT JOIN (SELECT query, min(label) AS prediction
               FROM {_nearest_neighbours_sql(queries, candidates, flowers.MEASUREMENT_COLUMNS, 2)} GROUP BY query)
    USING (query)
)"""


CLASSIFIED_ARRIVALS = _flower_predictions_sql(_NEW_FLOWERS, _LABELLED_FLOWERS)

FLOWER_TRAINING = f"SELECT row_id, variety, prediction FROM {_flower_predictions_sql(_TEST_FLOWERS, _TRAIN_FLOWERS)}"

_HELD_OUT_OUTCOMES = f"(SELECT 1 AS model_id, variety AS true_label, prediction FROM ({FLOWER_TRAINING}) WHERE prediction IS NOT NULL)"

FLOWER_HOLDOUT_REPORT = (
    f"SELECT * EXCLUDE (model_id) FROM {classification_report_sql(_HELD_OUT_OUTCOMES)}"
)

_RETRAINING_DATASET = f"""(
    SELECT *, {{'is_added': origin = 'arrival', 'origin_id': origin_id}} AS id, id AS query, variety AS label
    FROM ({UPSERTED_FLOWERS}) WHERE variety IS NOT NULL
)"""
_RETRAINING_TEST_FLOWERS = f"(FROM {_RETRAINING_DATASET} WHERE {is_test('origin_id')})"
_RETRAINING_TRAIN_FLOWERS = (
    f"(FROM {_RETRAINING_DATASET} WHERE NOT {is_test('origin_id')})"
)

FLOWER_RETRAINING = f"""
SELECT v1.origin, v1.origin_id, v1.variety, v1.prediction AS old_prediction, v2.prediction AS new_prediction
FROM {_flower_predictions_sql(_RETRAINING_TEST_FLOWERS, _TRAIN_FLOWERS)} v1
JOIN {_flower_predictions_sql(_RETRAINING_TEST_FLOWERS, _RETRAINING_TRAIN_FLOWERS)} v2 USING (query)
"""

FLOWER_NEAREST_NEIGHBOURS = f"""
SELECT query AS arrival_id, place, id AS row_id, label AS variety, distance
FROM {_nearest_neighbours_sql(_NEW_FLOWERS, _LABELLED_FLOWERS, flowers.MEASUREMENT_COLUMNS, 2)}
"""

WINE_KNN_CLASSIFY = f"""
WITH rated AS (FROM {_WINES} WHERE quality IS NOT NULL), unrated AS (FROM {_WINES} WHERE quality IS NULL),
voters AS (
    SELECT *, count(*) OVER (PARTITION BY query, label) AS n_votes
    FROM {_nearest_neighbours_sql("unrated", "rated", wines.FEATURE_COLUMNS, 4)})
SELECT query AS wine_key, first(label ORDER BY n_votes DESC, label) AS prediction, max(n_votes)::INTEGER AS votes,
       list(id ORDER BY place) AS neighbour_keys
FROM voters GROUP BY query
"""

WINE_KNN_K_SWEEP = f"""
WITH rated AS (SELECT *, {is_test("wine_key")} AS is_test FROM {_WINES} WHERE quality IS NOT NULL),
settings AS (SELECT unnest(range(2, 13, 2))::INTEGER AS k),
votes AS (
    SELECT k, query, label, count(*) AS n_votes
    FROM {_nearest_neighbours_sql("rated", "(FROM rated WHERE NOT is_test)", wines.FEATURE_COLUMNS, 12)} JOIN settings ON place <= k
    GROUP BY ALL),
predictions AS (SELECT k, query, first(label ORDER BY n_votes DESC, label) AS prediction FROM votes GROUP BY ALL)
SELECT k, avg((prediction = quality)::INTEGER) FILTER (NOT is_test) AS train_accuracy,
       avg((prediction = quality)::INTEGER) FILTER (is_test) AS test_accuracy,
       train_accuracy + test_accuracy AS accuracy_sum
FROM settings LEFT JOIN predictions USING (k) LEFT JOIN rated USING (query) GROUP BY k
"""
