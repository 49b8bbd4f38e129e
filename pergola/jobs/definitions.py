"""Table, view and model definitions shared by the wine and flower jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import DataType

from pergola.domain import flowers, wines
from pergola.models.boosting import GradientBoosting
from pergola.models.ensembles import Learner
from pergola.models.forest import RandomForest
from pergola.operators.expectations import rules_from_ranges
from pergola.sources.tables import (
    BIGINT,
    FLOWER_COLUMNS,
    STRING,
    TIMESTAMP,
    WINE_FEATURE_COLUMNS,
    WINE_MEASURE_COLUMNS,
    build_schema,
)
from pergola.store import TableSpec, ViewSpec

# Lineage columns: `origin` is the row's source and `origin_id` is its id in that source.
# Reruns use them to detect rows that were already written.
HISTORY, ARRIVAL = "history", "arrival"
_ORIGIN_COLUMNS = {"origin": STRING, "origin_id": BIGINT}
ORIGIN_KEY = tuple(_ORIGIN_COLUMNS)

# Sources of a wine's quality label.
PANEL, MODEL = "panel", "model"

# The latest write, ordered by these columns, is a wine's current row.
WRITE_ORDER_COLUMNS = ("written_at", "write_id")

WINE_SAMPLES = TableSpec(
    name="wine_samples",
    version=1,
    schema=build_schema(
        {wines.KEY_COLUMN: BIGINT, "row_id": BIGINT, **WINE_MEASURE_COLUMNS}
    ),
    primary_key=(wines.KEY_COLUMN,),
    description="Cleaned wines before binning",
)

WINE_FEATURES = TableSpec(
    name="wine_features",
    version=1,
    schema=build_schema(
        {
            wines.KEY_COLUMN: BIGINT,
            "write_id": BIGINT,
            "written_at": TIMESTAMP,
            **WINE_FEATURE_COLUMNS,
            wines.LABEL: BIGINT,
            "label_source": STRING,
            **_ORIGIN_COLUMNS,
        }
    ),
    primary_key=(wines.KEY_COLUMN,),
    order_by=WRITE_ORDER_COLUMNS,
    description="Binned and encoded wines with their quality",
)

FLOWERS = TableSpec(
    name="flowers",
    version=1,
    schema=build_schema({**FLOWER_COLUMNS, **_ORIGIN_COLUMNS}),
    primary_key=flowers.MEASUREMENT_COLUMNS,
    order_by=(f"origin <> '{HISTORY}'", "origin_id"),
    description="Flowers, one per combination of the four measures",
)

FLOWER_RULES = tuple(rules_from_ranges(flowers.VALID_RANGES))


def _prediction_log(
    name: str, entity_key_types: Mapping[str, DataType], label_type: DataType
) -> TableSpec:
    columns = {
        "entry_id": BIGINT,
        **entity_key_types,
        "model_id": BIGINT,
        "prediction": label_type,
        "true_label": label_type,
        "logged_at": STRING,
        "logged_time": TIMESTAMP,
    }
    return TableSpec(
        name,
        1,
        build_schema(columns),
        ("entry_id",),
        description="Predictions beside their labels",
    )


WINE_PREDICTIONS = _prediction_log(
    "wine_predictions", {wines.KEY_COLUMN: BIGINT}, BIGINT
)
FLOWER_PREDICTIONS = _prediction_log("flower_predictions", _ORIGIN_COLUMNS, STRING)

WINE_SAMPLES_VIEW = ViewSpec.over(
    WINE_SAMPLES, without=["row_id"], description="The unbinned measures"
)

WINE_FEATURES_VIEW = ViewSpec.over(
    WINE_FEATURES,
    labels=[wines.LABEL],
    without=[*WRITE_ORDER_COLUMNS, "label_source", *_ORIGIN_COLUMNS],
    description="Input of the wine models",
)

# The flower table's primary key is its measurements, so the view is keyed by source and source id instead.
FLOWERS_VIEW = ViewSpec(
    name=FLOWERS.name,
    version=1,
    table_name=FLOWERS.name,
    table_version=FLOWERS.version,
    key=ORIGIN_KEY,
    features=flowers.MEASUREMENT_COLUMNS,
    labels=(flowers.LABEL_COLUMN,),
    description="Input of the flower model",
    split_by=("origin_id",),
)


@dataclass(frozen=True)
class WineModelSpec:
    """Registry metadata and training configuration for a wine model.

    ``starter`` is a smaller fallback model that a daily job trains when no model is registered.
    """

    name: str
    description: str
    learner: Learner
    starter: Learner
    version: int = 1


WINE_PREDICTOR = WineModelSpec(
    name="wine_predictor",
    description="Predicts the quality of stored wines",
    learner=GradientBoosting(size=85, max_depth=10, seed=25),
    starter=GradientBoosting(size=30, max_depth=5, seed=25, learning_rate=0.2),
)

WINE_LABELLER = WineModelSpec(
    name="wine_labeller",
    description="Gives new, untasted wines their quality",
    learner=RandomForest(size=139, max_depth=13, seed=38),
    starter=RandomForest(size=40, max_depth=8, seed=38),
)

WINE_NEIGHBOURS = 4

FLOWER_MODEL_NAME = "flower_classifier"
FLOWER_NEIGHBOURS = 2
