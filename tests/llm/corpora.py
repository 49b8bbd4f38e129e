"""Small test corpora. All texts are synthetic, and the unusual or malformed ones are intentional."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from types import ModuleType

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pergola.operators.joins import lookup
from tests.support import get_data_dir

Rows = Sequence[tuple[int | None, str | None]]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key",
    "variant",
    "source",
    "starts",
    "result",
    "kept",
    "fingerprint",
    "length",
    "n_words",
    "Text",
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioustrnlé", k=rng.randint(2, 8))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> Rows:
    """Build rows with nulls, empty and very long texts, unusual characters, periodic text, duplicate rows and IDs."""
    passage = generate_text(0, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "two  Words\n"),
        (-6, f"{generate_text(1, 30)} {passage} {generate_text(2, 30)}"),
        (2**40, f"{passage}\n{generate_text(3, 60)}"),
        (8, generate_text(4, 80)),
        (8, generate_text(4, 80)),
        (9, generate_text(4, 80).replace(" ", " \t ")),
        (10, generate_text(5, 90)),
        (10, f"{generate_text(6, 20)} {passage}"),
        (None, generate_text(7, 75)),
        (None, generate_text(5, 90)),
        (None, None),
        (2**63 - 1, "the greatest id"),
        (-(2**63), "the least id"),
        (11, "a" * 700),
        (12, "ha ho " * 150),
        (
            13,
            "日本語のテキスト、😀 naïve ÉTÉ  x\x00y\x1c z\u0085 it's  we'll\n\n 12,345.6!? "
            * 9,
        ),
        (14, f"{generate_text(8, 60)}\n{generate_text(8, 60)}\n\n"),
        (15, generate_text(9, 40_000)),
    ]


def make_skewed_rows() -> Rows:
    """Build a skewed corpus: a third of the texts are exact duplicates, and most others share a passage and a line."""
    passage = generate_text(10, 60)
    duplicate_text = generate_text(11, 120)
    overlapping_texts = [
        f"{generate_text(n, n % 40)} {passage} {generate_text(-n, n % 30)}\nAll Rights Reserved"
        for n in range(100, 200)
    ]
    near_duplicates = [
        duplicate_text.replace(word, "edited", 1)
        for word in duplicate_text.split()[::6]
    ]
    texts = [duplicate_text] * 60 + overlapping_texts + near_duplicates
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def load_sample_rows() -> Rows:
    table = pq.read_table(f"{get_data_dir('sf0.001')}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


parametrize_corpora = pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), make_skewed_rows(), load_sample_rows(), []],
    ids=["odd", "crowded", "given", "empty"],
)


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame in a few partitions, adding ``n_chars`` and null columns with conflicting names."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for _, text in rows], pa.int64()
            ),
            **{name: pa.nulls(len(rows), pa.string()) for name in CONFLICTING_COLUMNS},
        }
    )
    return spark.createDataFrame(table).coalesce(3)


def assert_rows(df: DataFrame, columns: str, expected: Iterable[tuple]) -> None:
    """Assert that the space-separated ``columns`` contain exactly the expected rows, ignoring order."""
    col_indices = [df.columns.index(name) for name in columns.split()]
    actual = ([row[i] for i in col_indices] for row in df.collect())
    assert Counter(map(_to_hashable, actual)) == Counter(map(_to_hashable, expected))


def track_lookup_skew(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType
) -> list[float]:
    """Patch the module's lookups to use a hot-key threshold of 200 rows.

    The returned list records the fraction of rows in the largest partition of each lookup.
    """
    max_partition_fractions = []

    def lookup_spy(*args, **kwargs) -> DataFrame:
        joined_df = lookup(*args, **kwargs, hot_key_rows=200)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        max_partition_fractions.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    monkeypatch.setattr(module, "lookup", lookup_spy)
    return max_partition_fractions


def _to_hashable(value: object) -> object:
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value
