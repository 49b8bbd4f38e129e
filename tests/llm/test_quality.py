from collections import Counter

import pytest

from pergola.llm import quality
from tests.llm.corpora import (
    assert_rows,
    create_documents_df,
    parametrize_corpora,
    load_sample_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def measured(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@parametrize_corpora
def test_quality_metrics_match_brute_force(spark, rows):
    metrics_df = quality.compute_quality_metrics(create_documents_df(spark, rows))
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words"
    assert_rows(
        metrics_df, columns, [(doc_id, *measured(text)) for doc_id, text in rows]
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    # Synthetic texts that each violate exactly one rule.
    clean_text = generate_text(1, 80)
    failing_texts = {
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "symbol_heavy": clean_text.replace(" ", "# "),
        "repeated_lines": "\n".join(
            f"{word}\nmenu\nmenu" for word in sorted(set(clean_text.split()))
        ),
        "shouting": clean_text.upper(),
        "few_letters": " ".join(map(str, range(1000, 1080))),
        "short_words": " ".join(map(chr, range(0x4E00, 0x4E50))),
        "long_words": " ".join(word * 9 for word in clean_text.split()),
    }
    rows = [
        (0, clean_text),
        *((quality.rule_bitmask([name]), text) for name, text in failing_texts.items()),
    ]
    assert list(failing_texts) == [rule.name for rule in quality.RULES]
    assert_rows(
        quality.compute_quality_metrics(create_documents_df(spark, rows)),
        "doc_id failure_bits",
        [(bit, bit) for bit, _ in rows],
    )


def test_policy_decisions_match_quality_labels(spark, medium_tables):
    metrics_df = quality.compute_quality_metrics(
        spark.read.parquet(f"{medium_tables}/documents.parquet")
    )
    evaluation_df = quality.apply_policy(metrics_df).join(
        spark.read.parquet(f"{medium_tables}/labels.parquet"), "doc_id"
    )
    assert (
        evaluation_df.filter("n_words >= 50")
        .selectExpr("avg(int(kept = boolean(quality)))")
        .first()[0]
        > 0.99
    )


@pytest.mark.parametrize(
    "rows", [[*load_sample_rows(), *make_edge_case_rows()], []], ids=["mixed", "empty"]
)
def test_ablations_match_toggling_each_policy_rule(spark, rows):
    metrics_df = quality.compute_quality_metrics(create_documents_df(spark, rows))
    failure_masks = [row.failure_bits for row in metrics_df.collect()]

    def count_passing(rule_names):
        return sum(
            not mask & quality.rule_bitmask(rule_names) for mask in failure_masks
        )

    expected = [
        (
            version,
            rule.name,
            count_passing(rules),
            abs(count_passing(rules ^ {rule.name}) - count_passing(rules)),
        )
        for version, rules in (
            (policy.version, set(policy.rules)) for policy in quality.POLICIES
        )
        for rule in quality.RULES
    ]
    assert_rows(
        quality.compute_rule_ablations(metrics_df),
        "policy_version rule n_kept n_decided",
        expected if rows else [],
    )


def test_filter_preserves_passing_rows_and_evaluates_udf_once(spark):
    documents_df = create_documents_df(
        spark,
        [
            (None, generate_text(1, 60)),
            (2, None),
            (3, generate_text(2, 60)),
            (3, "short"),
        ],
    )
    filtered_df = quality.filter_by_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert_rows(
        filtered_df,
        "doc_id text",
        [(None, generate_text(1, 60)), (3, generate_text(2, 60))],
    )
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_rejects_unknown_rules():
    with pytest.raises(ValueError, match="no_such_rule"):
        quality.rule_bitmask(["no_such_rule"])
