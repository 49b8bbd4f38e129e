"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is materialized as Parquet in shared storage and read back as the next stage's input, so losing an
executor recomputes at most the current stage. All stages but the last preserve their input columns, regardless
of column names or nulls. Null text is treated as empty, null ids sort last, and repeated rows count as
duplicates. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pergola.llm import exact_dedup, packing, quality, simhash, suffix_dedup
from pergola.llm.chunks import resolve_tokenizer_path
from pergola.llm.corpus import materialize
from pergola.llm.queries import PACKING_TOKENIZER, read_documents


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace, and keep the row with the smallest id (nulls last)."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash (Hamming distance <= 2) and keep the row with the smallest id in each."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, recompute ``n_chars`` and drop documents left empty."""
    return suffix_dedup.strip_repeated_bytes(docs, min_bytes=200)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and position in a 2048-token sequence. Empty text is one token."""
    return packing.pack_pieces(
        packing.with_checksums(
            packing.tokenize_and_split(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
        )
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_text),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
