"""Predefined queries that run each operator with its production settings on the full ``documents`` table.

Where an operator returns texts or token ids, its query returns their counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pergola.llm import (
    bpe,
    exact_dedup,
    line_dedup,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
)
from pergola.llm.chunks import resolve_tokenizer_path
from pergola.llm.corpus import materialize
from pergola.llm.substring_dedup import remove_repeated_passages
from pergola.llm.suffix_dedup import remove_repeated_bytes
from pergola.runtime import new_scratch_path
from pergola.sources.tables import table_path

ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
N_SHARDS = 64

# Label categories in classifier chain order: the quality prediction is an input to the toxicity model.
CATEGORIES = ("quality", "toxic")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    model = bpe.BpeModel.from_rank_file(
        resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir)
    )
    return bpe.encode_documents(
        read_documents(spark, data_dir), model, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """For each document piece, return the CRC-32 of its token ids and its position in a 2048-token sequence."""
    pieces_df = packing.tokenize_and_split(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return packing.pack_pieces(packing.with_checksums(pieces_df).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the base policy, and whether the current policy keeps it."""
    metrics_df = materialize(
        quality.compute_quality_metrics(read_documents(spark, data_dir)),
        "quality-ledger",
    )
    return quality.apply_policy(
        metrics_df.withColumn("base_failed", quality.BASE_POLICY.rejects())
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents and words whose outcome depends on that rule alone."""
    return quality.compute_rule_ablations(
        quality.compute_quality_metrics(read_documents(spark, data_dir))
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near duplicates."""
    components_df = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the bytes in repeated 200-byte substrings and hash the remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words in 50-word windows found in an earlier document and hash the rest."""
    deduplicated_df = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the copy to keep."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the lines dropped for appearing in ten or more documents and hash the rest."""
    return line_dedup.drop_common_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier chain on ``labels`` and return each document's ``toxic`` prediction and probabilities."""
    documents = read_documents(spark, data_dir)
    chain = toxicity.train_chain(
        documents, spark.read.parquet(table_path(data_dir, "labels")), CATEGORIES
    )
    return chain.score(documents).select(
        "doc_id", "toxic", "toxic_probability", "quality_probability"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shards and return each one's slot, shard and size as read back from the files."""
    assigned_df = sharding.assign_shards(
        read_documents(spark, data_dir), range(N_SHARDS)
    )
    written_df = sharding.write_shards(assigned_df, new_scratch_path(spark, "shards"))
    return written_df.select(
        "doc_id",
        "slot",
        "shard",
        F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"),
    )
