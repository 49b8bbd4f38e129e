"""Remove lines that appear in many documents, using only built-in Spark functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pergola.llm.corpus import DOC_KEY_COLUMNS, Corpus, materialize
from pergola.operators.joins import lookup

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Identify each line by two independent 64-bit hashes to avoid shuffling its text.
_HASH = ["hash_a", "hash_b"]


def drop_common_lines(
    documents_df: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, ``n_lines`` and the zero-based ``dropped`` positions for every row.

    Lines are split on ``\\n`` and normalised by trimming ASCII whitespace and lowercasing A-Z. If a
    normalised line has at least ``min_chars`` code points and appears in at least ``min_documents``
    documents, every occurrence is removed.

    Null or empty text counts as one empty line. Rows with the same ``doc_id`` count as one document, as do
    all rows with a null id; common lines are still removed from each of those rows.
    Text is never truncated, other columns are ignored, and empty input produces no rows.
    """
    corpus = Corpus.of(documents_df)
    normalised_line = F.translate(
        F.btrim("line", F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase
    )
    lines_df = materialize(
        corpus.rows.select(
            *DOC_KEY_COLUMNS,
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .filter(F.length(F.btrim("line", F.lit(WHITE_SPACE))) >= min_chars)
        .select(*DOC_KEY_COLUMNS, "position", normalised_line.alias("key"))
        .select(
            *DOC_KEY_COLUMNS,
            "position",
            *(F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH),
        ),
        "lines",
    )
    # The distinct count shuffles by hash and document first, so even the most frequent line does not cause skew.
    doc_counts_df = lines_df.groupBy(*_HASH).agg(
        F.count_distinct("doc_key").alias("n_documents")
    )
    common_lines_df = materialize(
        doc_counts_df.filter(F.col("n_documents") >= min_documents).select(*_HASH),
        "common-lines",
    )
    # Salt hot keys by document and line position to distribute them across tasks.
    occurrences_df = lookup(
        lines_df,
        common_lines_df,
        on=_HASH,
        spread_by=[*DOC_KEY_COLUMNS, "position"],
        how="inner",
    )
    dropped_df = occurrences_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set("position").alias("dropped")
    )

    annotated_df = corpus.joined(materialize(dropped_df, "dropped-lines")).select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.sort_array(F.coalesce("dropped", F.array().cast("array<int>"))).alias(
            "dropped"
        ),
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return annotated_df.select(
        "doc_id",
        F.array_join(
            F.transform(retained_positions, lambda position: F.get("lines", position)),
            "\n",
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        "dropped",
    )
