"""Bulk synthetic data generation. Each row is deterministic given the seed and its row ID."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pergola.functions.randomness import uniform

# Ranges of the random multipliers for a column's mean, standard deviation and relative range.
MEAN_FACTOR = (-5.0, 10.0)
STD_FACTOR = (-4.1, 5.1)
RANGE_FACTOR = (-7.0, 8.0)

# Random draw 0 selects a row's class; subsequent draws generate its measures.
CLASS_DRAW_INDEX = 0


def sample_from_class_bounds(
    df: DataFrame,
    id_column: str,
    bounds: Mapping[str, Sequence[tuple[float, float]]],
    measures: Sequence[str],
    label_column: str,
    seed: int,
) -> DataFrame:
    """Assign each row a uniformly random class and sample measures uniformly within its bounds.

    A measure's lower and upper bounds may be given in either order.
    """
    with_class_df = df.withColumn(
        "_class", uniform(seed, id_column, CLASS_DRAW_INDEX, 0, len(bounds)).cast("int")
    )
    choices = {
        name: F.array(
            *(
                uniform(seed, id_column, i + 1, *sorted(class_bounds[i]))
                for class_bounds in bounds.values()
            )
        )
        for i, name in enumerate(measures)
    }
    choices[label_column] = F.array(*map(F.lit, bounds))
    return with_class_df.withColumns(
        {name: F.get(choice, "_class") for name, choice in choices.items()}
    ).drop("_class")


def sample_from_statistics(
    df: DataFrame,
    id_column: str,
    statistics: Mapping[str, Mapping[str, float | None]],
    seed: int,
) -> DataFrame:
    """Add a high-variance, non-negative random value for each column in ``statistics``.

    Each value is ``|mean * a + std * b + (min - max) / mean * c|`` with independent random factors
    a, b and c. It is null for a column whose mean is 0 or whose standard deviation is undefined.
    """
    factor_ranges = (MEAN_FACTOR, STD_FACTOR, RANGE_FACTOR)
    values = {}
    for i, (name, column_stats) in enumerate(statistics.items()):
        mean = column_stats["mean"]
        std = column_stats["std"]
        if not mean or std is None:
            values[name] = F.lit(None).cast("double")
            continue
        a, b, c = (
            uniform(seed, id_column, 3 * i + j + 1, *bounds)
            for j, bounds in enumerate(factor_ranges)
        )
        values[name] = F.abs(
            a * mean
            + b * std
            + c * ((column_stats["min_value"] - column_stats["max_value"]) / mean)
        )
    return df.withColumns(values)
