"""DuckDB equivalent of the only query in :mod:`pergola.plans.training` that can be expressed in SQL."""

from pergola.plans.inputs_sql import CURRENT_WINES, HAS_FEATURES

STRATIFIED_FOLDS = f"""
SELECT wine_key, quality,
       (3 * (row_number() OVER (PARTITION BY quality ORDER BY wine_key) - 1)
          // count(*) OVER (PARTITION BY quality) + 1)::INTEGER AS fold
FROM {CURRENT_WINES} WHERE {HAS_FEATURES} AND quality IS NOT NULL
"""
