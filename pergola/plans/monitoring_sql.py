"""DuckDB SQL equivalents of the queries in :mod:`pergola.plans.monitoring`."""

from pergola.plans.inputs_sql import (
    CURRENT_WINES,
    FLOWER_LOG_ENTRIES,
    HAS_FEATURES,
    HAS_OUTCOME,
    WINE_LOG_ENTRIES,
    classification_report_sql,
)

_OUTCOMES_BY_MODEL = (
    f"(SELECT * FROM {WINE_LOG_ENTRIES} WHERE model_id IS NOT NULL AND {HAS_OUTCOME})"
)


def _confusion_matrix_sql(outcomes: str, group_key: str) -> str:
    return f"""(
    WITH outcomes AS {outcomes},
    classes AS (SELECT {group_key}, true_label AS class FROM outcomes UNION SELECT {group_key}, prediction FROM outcomes),
    gates AS (SELECT {group_key}, count(DISTINCT prediction) AS n_predicted_classes FROM outcomes GROUP BY ALL),
    cells AS (SELECT {group_key}, a.class AS true_label, b.class AS prediction
              FROM classes a JOIN classes b USING ({group_key}))
    SELECT {group_key}, true_label, prediction, count(entry_id) AS n, n_predicted_classes
    FROM cells JOIN gates USING ({group_key}) LEFT JOIN outcomes USING ({group_key}, true_label, prediction) GROUP BY ALL
)"""


CONFUSION_MATRIX = f"""
SELECT true_label, prediction, n
FROM {_confusion_matrix_sql(f"(SELECT *, 1 AS whole_log FROM {WINE_LOG_ENTRIES} WHERE {HAS_OUTCOME})", "whole_log")}
"""

CLASSIFICATION_REPORT = f"SELECT * FROM {classification_report_sql(_OUTCOMES_BY_MODEL)}"

WINE_MONITOR_CONFUSION = f"""
WITH matrix AS {_confusion_matrix_sql(_OUTCOMES_BY_MODEL, "model_id")}
SELECT *, 'True Quality: ' || true_label AS row_caption, 'Pred Quality: ' || prediction AS column_caption
FROM matrix WHERE n_predicted_classes >= 2
UNION ALL BY NAME
SELECT DISTINCT model_id, n_predicted_classes FROM matrix WHERE n_predicted_classes < 2
"""

_FLOWER_OUTCOMES_TO_DATE = f"""(
    WITH dated AS (SELECT * FROM {FLOWER_LOG_ENTRIES} WHERE log_day IS NOT NULL AND {HAS_OUTCOME})
    SELECT days.log_day, entry_id, true_label, prediction
    FROM (SELECT DISTINCT log_day FROM dated) days JOIN dated ON dated.log_day <= days.log_day
)"""

FLOWER_MONITOR_HISTORY = f"""
SELECT log_day, true_label, prediction, n FROM {_confusion_matrix_sql(_FLOWER_OUTCOMES_TO_DATE, "log_day")}
WHERE n_predicted_classes = 3
"""

DAILY_ACCURACY = f"""
SELECT *, n_correct / n AS accuracy, sum(n_correct) OVER so_far / sum(n) OVER so_far AS accuracy_to_date
FROM (SELECT log_day, count(*) AS n, count(*) FILTER (prediction = true_label) AS n_correct
      FROM {WINE_LOG_ENTRIES} WHERE log_day IS NOT NULL AND {HAS_OUTCOME} GROUP BY log_day)
WINDOW so_far AS (ORDER BY log_day)
"""

PREDICTIONS_WITH_LABELS = f"""
SELECT entry_id, wine_key, prediction, write_id IS NOT NULL AS key_found, quality AS stored_label,
       prediction = quality AS is_correct
FROM {WINE_LOG_ENTRIES} LEFT JOIN {CURRENT_WINES} USING (wine_key)
"""

ACCURACY_BY_LABEL_SOURCE = f"""
SELECT model_id, label_source, count(*) AS n, count(DISTINCT wine_key) AS n_wines,
       count(*) FILTER (prediction = quality) AS n_correct, n_correct / n AS accuracy
FROM {WINE_LOG_ENTRIES} JOIN {CURRENT_WINES} USING (wine_key)
WHERE prediction IS NOT NULL AND quality IS NOT NULL GROUP BY model_id, label_source
"""

SCORING_BACKLOG = f"""
SELECT wine_key, written_at, last_scored_at, if(last_scored_at IS NULL, 'unscored', 'rewritten') AS reason
FROM {CURRENT_WINES}
LEFT JOIN (SELECT wine_key, max(logged_time) AS last_scored_at FROM {WINE_LOG_ENTRIES}
           WHERE prediction IS NOT NULL GROUP BY wine_key) USING (wine_key)
WHERE {HAS_FEATURES} AND (last_scored_at IS NULL OR written_at > last_scored_at)
"""

PREDICTION_LOG_APPEND = f"""
SELECT entry_id, wine_key, model_id, prediction, true_label, logged_time, log_day = max(log_day) OVER () AS appended
FROM {WINE_LOG_ENTRIES} WHERE logged_time IS NOT NULL
"""

PREDICTION_LOG_BY_TIME = f"""
SELECT logged_at, logged_time, entry_id, prediction, true_label, count(*) OVER same_text - 1 AS n_replaced
FROM {FLOWER_LOG_ENTRIES} WINDOW same_text AS (PARTITION BY logged_at) QUALIFY entry_id = max(entry_id) OVER same_text
"""

RECENT_PREDICTIONS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS log_name, row_number() OVER (ORDER BY logged_time DESC, entry_id DESC)::INTEGER AS place,
       entry_id, logged_time, prediction::VARCHAR AS prediction, true_label::VARCHAR AS true_label
FROM {entries} WHERE logged_time IS NOT NULL QUALIFY place <= 4"""
    for name, entries in (("wine", WINE_LOG_ENTRIES), ("flower", FLOWER_LOG_ENTRIES))
)

MODEL_REGISTRY_LOOKUP = """
WITH standing AS (
    SELECT model_name, model_version, model_id, if(isfinite(accuracy), accuracy, NULL) AS accuracy,
           [field.column_name FOR field IN input_schema] AS input_columns
    FROM model_entries
    QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY created_at DESC, model_id DESC) = 1)
SELECT *, accuracy IS NOT NULL AND row_number() OVER ranking = 1 AS is_best
FROM standing WINDOW ranking AS (PARTITION BY model_name ORDER BY accuracy DESC NULLS LAST, model_version DESC)
"""

LIVE_VERSUS_REGISTERED_ACCURACY = f"""
SELECT model_id, model_name, model_version, if(isfinite(accuracy), accuracy, NULL) AS registered_accuracy,
       n_entries, n_judged, live_accuracy, live_accuracy < registered_accuracy AS worse
FROM (SELECT model_id, count(*) AS n_entries, count(*) FILTER ({HAS_OUTCOME}) AS n_judged,
             count(*) FILTER (prediction = true_label) / nullif(n_judged, 0) AS live_accuracy
      FROM {WINE_LOG_ENTRIES} WHERE model_id IS NOT NULL GROUP BY model_id)
LEFT JOIN model_entries USING (model_id)
"""
