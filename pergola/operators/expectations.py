"""Column range checks: validation reports, batch-level validation and row-level quarantine."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pergola.functions.numeric import double_sql, quoted
from pergola.operators.cleaning import is_complete
from pergola.operators.joins import join_summary
from pergola.sources.literal import create_literal_df


class ValidationError(ValueError):
    """Raised when rows violate an enforced rule."""


@dataclass(frozen=True)
class RangeRule:
    """A rule requiring a column's values to fall within inclusive bounds.

    A ``None`` or NaN bound is ignored. Null and NaN values are skipped; infinities are checked against the bounds.
    """

    column: str
    min_value: float | None = None
    max_value: float | None = None

    @property
    def checked_sql(self) -> str:
        return (
            f"({quoted(self.column)} IS NOT NULL AND NOT isnan({quoted(self.column)}))"
        )

    @property
    def broken_sql(self) -> str:
        violation_conditions = [
            f"{quoted(self.column)} {op} {bound if isinstance(bound, int) else double_sql(bound)}"
            for op, bound in (("<", self.min_value), (">", self.max_value))
            if bound is not None and not math.isnan(bound)
        ]
        return (
            f"({self.checked_sql} AND ({' OR '.join(violation_conditions) or 'false'}))"
        )


def rules_from_ranges(ranges: Mapping[str, Sequence[float | None]]) -> list[RangeRule]:
    """Create one rule per entry of ``{column: (min_value, max_value)}``."""
    return [RangeRule(name, low, high) for name, (low, high) in ranges.items()]


def rules_from_data(df: DataFrame, columns: Sequence[str]) -> list[RangeRule]:
    """Infer rules from each column's observed range. Columns with no values are unbounded."""
    values = [F.when(is_complete(df, [name]), F.col(name)) for name in columns]
    bounds = df.agg(*(F.array(F.min(value), F.max(value)) for value in values)).first()
    return rules_from_ranges(dict(zip(columns, bounds)))


def violates_any_rule(rules: Sequence[RangeRule]) -> Column:
    """Return a predicate that is true for rows violating at least one rule. It is never null."""
    return F.expr(" OR ".join(rule.broken_sql for rule in rules) or "false")


def quarantine(
    df: DataFrame, rule_table: DataFrame, columns: Sequence[str], key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows using the rules in ``rule_table`` that apply to ``columns``.

    Invalid rows list the violated rule IDs in ``broken_rules``. To support any number of rules, rows are first
    checked against the strictest bounds per column, and only invalid rows are joined to the rules.
    ``key_col`` must uniquely identify each row.
    """
    rules_df = rule_table.selectExpr(
        "rule_id",
        "trim(column_name) AS measure",
        "nanvl(min_value, NULL) AS low",
        "nanvl(max_value, NULL) AS high",
    ).filter(F.col("measure").isin(*columns))
    strictest_bounds = (
        rules_df.groupBy("measure").agg(F.max("low"), F.min("high")).collect()
    )
    is_invalid = violates_any_rule([RangeRule(*bounds) for bounds in strictest_bounds])

    values_df = (
        df.filter(is_invalid)
        .unpivot([key_col], list(columns), "measure", "value")
        .dropna(subset=["value"])
    )
    violations_df = (
        join_summary(
            values_df, rules_df, on=["measure"], spread_by=[key_col], how="inner"
        )
        .filter("value < low OR value > high")
        .groupBy(key_col)
        .agg(F.sort_array(F.collect_list("rule_id")).alias("broken_rules"))
    )
    return df.filter(~is_invalid), df.filter(is_invalid).join(violations_df, key_col)


def check(
    df: DataFrame, rules: Sequence[RangeRule], bound_type: str = "double"
) -> DataFrame:
    """Evaluate ``rules`` in a single pass over ``df`` and return one result row per rule."""
    count_exprs = [
        f"array(count_if({rule.checked_sql}), count_if({rule.broken_sql}))"
        for rule in rules
    ]
    n_rows, *rule_counts = df.selectExpr("count(*)", *count_exprs).first()
    return create_literal_df(
        df.sparkSession,
        [
            (
                rule.column,
                rule.min_value,
                rule.max_value,
                n_checked,
                n_rows - n_checked,
                n_failed,
                n_failed == 0,
            )
            for rule, (n_checked, n_failed) in zip(rules, rule_counts)
        ],
        f"column_name string, min_value {bound_type}, max_value {bound_type},"
        " n_checked bigint, n_missing bigint, n_failed bigint, success boolean",
    )


def enforce_rules(df: DataFrame, rules: Sequence[RangeRule]) -> None:
    """Raise :class:`ValidationError` if any row violates a rule."""
    if not rules:
        return
    violation_counts = df.selectExpr(
        *(f"count_if({rule.broken_sql})" for rule in rules)
    ).first()
    errors = [
        f"{count} values of {rule.column} lie outside [{rule.min_value}, {rule.max_value}]"
        for rule, count in zip(rules, violation_counts)
        if count
    ]
    if errors:
        raise ValidationError("; ".join(errors))


def validate_batches(
    df: DataFrame, rules: Sequence[RangeRule], batch_col: str
) -> DataFrame:
    """Report the failed row count and failed columns per batch. A batch is ``accepted`` if no rows fail."""
    failure_exprs = [
        F.when(F.expr(f"bool_or({rule.broken_sql})"), rule.column) for rule in rules
    ]
    failed_columns = F.array_compact(F.array(*failure_exprs).cast("array<string>"))
    return (
        df.groupBy(batch_col)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(violates_any_rule(rules)).alias("n_failed"),
            F.sort_array(F.array_distinct(failed_columns)).alias("failed_columns"),
        )
        .withColumn("accepted", F.expr("n_failed = 0"))
    )


def validate_with_rule_table(
    df: DataFrame, rule_table: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Validate ``columns`` against ``rule_table``, returning each rule's result and whether its suite passed.

    Rules stay in a DataFrame and are joined to the distinct values of their target column.
    """
    rules_df = rule_table.withColumn("measure", F.trim("column_name"))
    value_counts = (
        df.unpivot([], list(columns), "measure", "value")
        .dropna()
        .groupBy("measure", "value")
        .agg(F.count("*").alias("n"))
    )
    violation_sql = "value < nanvl(min_value, NULL) OR value > nanvl(max_value, NULL)"
    rule_counts = (
        join_summary(
            value_counts, rules_df, on=["measure"], spread_by=["value"], how="inner"
        )
        .groupBy("rule_id")
        .agg(
            F.sum("n").alias("n_checked"),
            F.expr(f"sum(IF({violation_sql}, n, 0)) AS n_failed"),
        )
    )
    status = (
        F.when(~F.col("measure").isin(*columns), "unknown_column")
        .when(F.col("n_failed") > 0, "failed")
        .otherwise("passed")
    )
    return (
        rules_df.join(rule_counts, "rule_id", "left")
        .fillna(0, ["n_checked", "n_failed"])
        .select(
            "rule_id", "suite_name", status.alias("status"), "n_checked", "n_failed"
        )
        .withColumn(
            "suite_passed",
            F.expr("bool_and(status = 'passed')").over(
                Window.partitionBy("suite_name")
            ),
        )
    )
