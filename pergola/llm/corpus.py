"""Utilities for reading documents, assigning join keys and materializing intermediate tables to shared storage."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pergola.runtime import new_scratch_path, session_settings

# Composite key used to join operator results back to their documents.
DOC_KEY_COLUMNS = ["doc_key", "variant"]

# The doc_key for rows with a null doc_id, chosen so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1

# Upstream shuffle files are never read after a table is written, so they can be cleaned up immediately.
_MATERIALIZE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so that it survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with session_settings(spark, _MATERIALIZE_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def estimate_num_partitions(
    spark: SparkSession, total_size: float, max_partition_size: float
) -> int:
    """Return the session's shuffle partition count, increased if partitions would exceed ``max_partition_size``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / max_partition_size),
    )


def with_source_struct(documents_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, a non-null ``text`` and the full input row as a ``source`` struct.

    Struct fields are named by position so that input column names cannot collide with an operator's columns.
    """
    column_names = documents_df.columns
    positional_df = documents_df.toDF(
        *(f"c{index}" for index in range(len(column_names)))
    )
    return positional_df.select(
        F.col(f"c{column_names.index('doc_id')}").cast("long").alias("doc_id"),
        F.coalesce(
            F.col(f"c{column_names.index('text')}").cast("string"), F.lit("")
        ).alias("text"),
        F.struct("*").alias("source"),
    )


def restore_source_columns(
    df: DataFrame, documents_df: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the ``documents_df`` columns packed by :func:`with_source_struct`, applying non-null ``overrides``."""
    columns = []
    for index, name in enumerate(documents_df.columns):
        source_col = F.col(f"source.c{index}")
        columns.append(
            (
                F.coalesce(overrides[name], source_col)
                if name in overrides
                else source_col
            ).alias(name)
        )
    return df.select(*columns)


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return with_source_struct(documents_df).drop("source")


def select_valid_utf8_texts(documents_df: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and replace invalid UTF-8 with U+FFFD, for operators that decode characters."""
    return select_texts(documents_df).withColumn("text", F.make_valid_utf8("text"))


@dataclass(frozen=True)
class Corpus:
    """Documents with a join key for each row, and their total text size in bytes.

    The key is derived from the row's content, so it is deterministic across retries. ``variant`` distinguishes
    different texts with the same id; when ids are unique it is a constant 0, which adds no shuffle cost.
    Rows with the same id and text share a key and therefore get the same results.
    """

    rows: DataFrame
    n_bytes: int
    unique_ids: bool

    @classmethod
    def of(cls, documents_df: DataFrame) -> Corpus:
        keyed_df = with_source_struct(documents_df).withColumn(
            "doc_key", F.coalesce("doc_id", F.lit(NULL_ID_SENTINEL))
        )
        id_stats_df = keyed_df.groupBy("doc_key").agg(
            F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("n_bytes")
        )
        max_rows_per_id, n_bytes = id_stats_df.agg(F.max("n"), F.sum("n_bytes")).first()
        has_unique_ids = max_rows_per_id in (None, 1)
        variant = F.lit(0).cast("long") if has_unique_ids else F.xxhash64("text")
        return cls(
            keyed_df.withColumn("variant", variant), n_bytes or 0, has_unique_ids
        )

    def joined(self, results_df: DataFrame, how: str = "left") -> DataFrame:
        """Join the corpus to ``results_df``, which must have at most one row per document key.

        Results are never broadcast: they grow with the corpus, and Spark would estimate the broadcast size
        from their compressed files, which are many times smaller than the data in memory.
        """
        if self.unique_ids:
            return self.rows.join(
                results_df.drop("variant").hint("merge"), "doc_key", how
            )
        return self.rows.join(results_df.hint("merge"), DOC_KEY_COLUMNS, how)

    def one_row_each(self, keys_df: DataFrame) -> DataFrame:
        """Return one corpus row for each document key in ``keys_df``."""
        matched_df = self.joined(keys_df.select(*DOC_KEY_COLUMNS), "left_semi")
        return (
            matched_df
            if self.unique_ids
            else matched_df.dropDuplicates(DOC_KEY_COLUMNS)
        )
