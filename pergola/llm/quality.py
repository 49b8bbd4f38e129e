"""Rule-based quality filtering, with failures recorded as a bitmask.

Texts are scanned once to build a metrics table with each document's metrics and one bit per failed rule.
Policies and ablations are bitwise operations on that table and never rescan the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pergola.llm.blocks import (
    WordSpans,
    to_utf8_bytes,
    blocks,
    sizes_to_offsets,
    flatten_texts,
    is_word_byte,
    run_start_mask,
)
from pergola.llm.corpus import restore_source_columns, select_texts, with_source_struct
from pergola.runtime import ensure_min_partitions

SYMBOLS = b"#*$%&|<>"

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_upper_words",
)


@dataclass(frozen=True)
class QualityRule:
    """A rule that a document fails when the SQL predicate ``fails`` is true for its metrics."""

    name: str
    fails: str


# A rule's index is its bit position in stored ``failure_bits`` values, so append new rules at the end.
RULES = (
    QualityRule("too_short", "n_words < 50"),
    QualityRule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule("symbol_heavy", "100 * n_symbols > 25 * n_words"),
    QualityRule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule("shouting", "100 * n_upper_words > 50 * n_words"),
    QualityRule("few_letters", "100 * n_letter_words < 50 * n_words"),
    QualityRule("short_words", "word_chars < 2 * n_words"),
    QualityRule("long_words", "word_chars > 20 * n_words"),
)


def rule_bitmask(names: Sequence[str]) -> int:
    """Return the combined bitmask of the named rules."""
    bits = {rule.name: 1 << index for index, rule in enumerate(RULES)}
    if unknown := set(names) - set(bits):
        raise ValueError(f"Unknown quality rules: {sorted(unknown)}")
    return sum(bits[name] for name in set(names))


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    def rejects(self) -> Column:
        return F.col("failure_bits").bitwiseAND(rule_bitmask(self.rules)) != 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
MARKUP_POLICY = QualityPolicy(2, (*BASE_POLICY.rules, "symbol_heavy", "repeated_lines"))
CURRENT_POLICY = QualityPolicy(
    3, (*MARKUP_POLICY.rules, "shouting", "few_letters", "short_words", "long_words")
)
POLICIES = (BASE_POLICY, MARKUP_POLICY, CURRENT_POLICY)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the :data:`QUALITY_METRICS` and ``failure_bits`` for every row.

    Words are separated by ASCII whitespace. ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that
    duplicate an earlier one; ``n_repeat_words`` counts words in trigrams that occur more than once in the
    text. A null or empty text scores 0 on every metric and fails only ``too_short``. A ratio exactly at
    a rule's threshold passes. Duplicate rows and rows with a null id each produce an output row.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _evaluate_rules(ensure_min_partitions(select_texts(documents))).drop("text")


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``policy_version`` and the ``kept`` flag to a metrics table."""
    return metrics_df.withColumns(
        {"policy_version": F.lit(policy.version), "kept": ~policy.rejects()}
    )


def filter_by_quality(
    documents: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Metrics are computed on each row, so no join is needed."""
    return restore_source_columns(
        apply_policy(
            _evaluate_rules(ensure_min_partitions(with_source_struct(documents))),
            policy,
        ).filter("kept"),
        documents,
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the effect of toggling each rule in each policy, with one row per policy and rule.

    ``n_failed`` documents fail the rule. ``n_decided`` of them, totalling ``words_decided`` words, fail no
    other rule in the policy: removing the rule would let them pass or, if it is not ``enforced``, adding
    it would reject them. ``fails_with`` is the bitmask of other rules failed by any document that fails it.
    """
    failure_counts_df = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("n_words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.name in policy.rules).alias("enforced"),
            F.lit(rule_bitmask([rule.name])).cast("long").alias("own"),
            F.lit(rule_bitmask(policy.rules)).cast("long").alias("mask"),
        )
        for policy in policies
        for rule in RULES
    ]
    fails_rule = "failure_bits & own <> 0"
    fails_only_rule = "failure_bits & (mask | own) = own"
    return (
        failure_counts_df.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule", "enforced")
        .agg(
            F.expr("sum(IF(failure_bits & mask = 0, n, 0)) AS n_kept"),
            F.expr(f"sum(IF({fails_rule}, n, 0)) AS n_failed"),
            F.expr(f"sum(IF({fails_only_rule}, n, 0)) AS n_decided"),
            F.expr(f"sum(IF({fails_only_rule}, n_words, 0)) AS words_decided"),
            F.expr(f"bit_or(IF({fails_rule}, failure_bits & ~own, 0)) AS fails_with"),
        )
    )


def _evaluate_rules(df: DataFrame) -> DataFrame:
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _compute_text_metrics(block["text"])
                    for block in blocks([pa.record_batch({"text": texts})])
                ]
            )

    schema = ", ".join(f"{name} long" for name in QUALITY_METRICS)
    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in a downstream filter.
    metrics_col = F.arrow_udf(compute_metrics, schema).asNondeterministic()("text")
    failure_bits_sql = " | ".join(
        f"IF({rule.fails}, {1 << index}L, 0L)" for index, rule in enumerate(RULES)
    )
    metrics_df = df.withColumn("measured", metrics_col).select(
        *df.columns, "measured.*"
    )
    return metrics_df.withColumn("failure_bits", F.expr(failure_bits_sql))


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    data, bounds = flatten_texts(texts)
    words = WordSpans(data, bounds, is_word_byte(data))
    vocab_bytes, vocab_bounds = flatten_texts(words.vocabulary)
    vocab_strings = words.vocabulary.view(pa.large_string())

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(word_values)[words.bounds])

    def count_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return sum_per_text(
            np.diff(sizes_to_offsets(byte_mask)[vocab_bounds])[words.codes]
        )

    def count_matching_words(pattern: str) -> np.ndarray:
        return sum_per_text(
            pc.match_substring_regex(vocab_strings, pattern).to_numpy(
                zero_copy_only=False
            )[words.codes]
        )

    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in to_utf8_bytes(texts)
    ]
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": count_bytes(vocab_bytes & 0xC0 != 0x80),
        "n_symbols": count_bytes(np.isin(vocab_bytes, list(SYMBOLS))),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": sum_per_text(_repeated_trigram_mask(words)),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_letter_words": count_matching_words(r"\pL"),
        "n_upper_words": count_matching_words(r"^\P{Ll}*\p{Lu}\P{Ll}*$"),
    }
    return pa.StructArray.from_arrays(
        [pa.array(metrics[name], pa.int64()) for name in QUALITY_METRICS],
        QUALITY_METRICS,
    )


def _repeated_trigram_mask(words: WordSpans) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    covered = np.zeros(len(words.codes), bool)
    starts = np.flatnonzero(words.row[:-2] == words.row[2:])
    groups = words.row[starts]
    # Refine the trigram groups one word at a time, dropping singleton groups early.
    for step in range(3):
        keys = groups * len(words.vocabulary) + words.codes[starts + step]
        order = np.argsort(keys)
        groups = np.cumsum(run_start_mask(keys[order]))
        is_repeated = np.bincount(groups)[groups] > 1
        starts = starts[order][is_repeated]
        groups = groups[is_repeated]
    for step in range(3):
        covered[starts + step] = True
    return covered
