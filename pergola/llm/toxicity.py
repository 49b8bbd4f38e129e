"""Toxicity scoring with a classifier chain: one linear model per category, using earlier predictions as features.

Later models are trained on out-of-fold probabilities, predicted by models that did not see the document. This
avoids label leakage, so earlier categories are weighted according to their reliability on unseen text.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pergola.llm.blocks import (
    WordSpans,
    blocks,
    sizes_to_offsets,
    flatten_texts,
    to_list_array,
)
from pergola.llm.corpus import materialize, select_valid_utf8_texts
from pergola.runtime import concurrently, ensure_min_partitions

# The sampled labels are broadcast, so this also limits the broadcast size.
MAX_LABELLED_ROWS = 20_000
MAX_TERMS = 2_000

# Each word is counted along with its prefixes of these lengths, which act as stems to match inflected forms.
STEM_LENGTHS = (4, 6)

# Minimum likelihood-ratio statistic between a term and a category for the term to be selected as a feature.
_MIN_EVIDENCE = 10.0
_RIDGE = 0.2
_MAX_ITERATIONS = 30
_EXAMPLES_PER_TASK = 5_000

# Intercept magnitude for a category whose labels are all positive or all negative.
_CERTAIN = 50.0

_IN_WORD = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression model with weights for ``terms`` followed by the previous categories' probabilities."""

    category: str
    terms: list[str]
    weights: list[float]
    intercept: float

    def probabilities(
        self, bag: _BagOfWords, previous_probs: Sequence[np.ndarray]
    ) -> np.ndarray:
        rows, columns, values = bag.features(self.terms, previous_probs)
        margins = self.intercept + np.bincount(
            rows, values * np.array(self.weights)[columns], bag.n_texts
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class ClassifierChain:
    links: tuple[CategoryClassifier, ...]

    def to_json(self) -> str:
        return json.dumps([asdict(classifier) for classifier in self.links])

    @classmethod
    def from_json(cls, text: str) -> ClassifierChain:
        return cls(tuple(CategoryClassifier(**params) for params in json.loads(text)))

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id`` and, per category, ``<category>_probability`` and a ``<category>`` prediction.

        Null or empty texts have no terms, so their scores derive from the intercepts. A probability equal to
        the threshold predicts false. Duplicate rows and rows with a null id are all scored. Texts are never
        truncated, other columns are ignored, and empty input returns no rows.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self.to_json())
        prob_columns = [
            f"{classifier.category}_probability" for classifier in self.links
        ]

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            classifiers = [
                CategoryClassifier(**params)
                for params in json.loads(broadcast_model.value)
            ]
            for block in blocks(batches):
                bag, probs = _BagOfWords(block["text"]), []
                for classifier in classifiers:
                    probs.append(classifier.probabilities(bag, probs))
                yield pa.record_batch(
                    [block["doc_id"], *probs], ["doc_id", *prob_columns]
                )

        schema = ", ".join(
            ["doc_id long", *(f"`{name}` double" for name in prob_columns)]
        )
        scored_df = ensure_min_partitions(
            select_valid_utf8_texts(documents)
        ).mapInArrow(score_batches, schema)
        return scored_df.withColumns(
            {
                classifier.category: F.col(name) > threshold
                for classifier, name in zip(self.links, prob_columns)
            }
        )


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_folds: int = 3,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_terms: int = MAX_TERMS,
) -> ClassifierChain:
    """Fit a classifier chain on the 0/1 ``categories`` columns of ``labels``, in the given order.

    Training uses at most ``max_labelled_rows`` labelled documents, sampled by id hash, and at most ``max_terms``
    terms per model. Duplicate texts share a fold. A null label excludes the document for that category,
    conflicting labels for an id resolve to 1, and rows with a null id are skipped. A category with no positive
    examples (including empty input) predicts probability 0, and one with no negative examples predicts 1.
    """
    if n_folds < 2:
        raise ValueError("Out-of-fold predictions need at least two folds.")
    spark = documents.sparkSession
    examples = _sample_training_examples(
        documents, labels, categories, n_folds, max_labelled_rows
    )
    term_counts = _count_document_frequencies(examples)

    classifiers = []
    for index, category in enumerate(categories):
        fit = partial(
            _fit_category_classifier, examples, term_counts, index, category, max_terms
        )
        # No model uses the last category's predictions, so it needs no out-of-fold models.
        folds = range(n_folds if index < len(categories) - 1 else 0)
        classifier, *fold_classifiers = concurrently(
            spark, *(partial(fit, held_out) for held_out in (None, *folds))
        )
        classifiers.append(classifier)
        if fold_classifiers:
            examples = _with_out_of_fold(examples, fold_classifiers)
    return ClassifierChain(tuple(classifiers))


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_folds: int,
    limit: int,
) -> DataFrame:
    """Sample examples with ``text``, ``fold``, per-category ``labels`` and an empty ``earlier`` probability array."""
    merged_labels = F.array(
        *(F.max((F.col(name).cast("int") != 0).cast("int")) for name in categories)
    ).alias("labels")
    labelled_df = (
        labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(merged_labels)
    )
    sample_df = (
        labelled_df.where(F.exists("labels", F.isnotnull))
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    examples = (
        select_valid_utf8_texts(documents)
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "labels")
    )
    examples = examples.agg(F.min("text").alias("text")).select(
        "text",
        F.pmod(F.xxhash64("text"), F.lit(n_folds)).alias("fold"),
        "labels",
        F.array().cast("array<double>").alias("earlier"),
    )
    return materialize(examples, "examples")


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count examples by ``term``, ``fold`` and ``labels``."""

    def extract_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield block.select(["fold", "labels"]).append_column(
                "terms", _BagOfWords(block["text"]).terms_by_text()
            )

    terms_df = examples.mapInArrow(
        extract_terms, "fold long, labels array<int>, terms array<string>"
    )
    exploded_df = terms_df.select(F.explode("terms").alias("term"), "fold", "labels")
    return materialize(
        exploded_df.groupBy("term", "fold", "labels").count(), "term-counts"
    )


def _fit_category_classifier(
    examples: DataFrame,
    term_counts: DataFrame,
    place: int,
    category: str,
    max_terms: int,
    held_out: int | None,
) -> CategoryClassifier:
    """Select terms and fit weights for the category at index ``place``, excluding fold ``held_out`` from both steps."""

    def filter_training_rows(df: DataFrame) -> DataFrame:
        labelled_df = df.withColumn("label", F.col("labels")[place]).where(
            "label IS NOT NULL"
        )
        return (
            labelled_df
            if held_out is None
            else labelled_df.where(F.col("fold") != held_out)
        )

    n_examples, n_positive = (
        filter_training_rows(examples).agg(F.count("*"), F.sum("label")).first()
    )
    if n_positive in (None, 0, n_examples):
        return CategoryClassifier(
            category, [], [0.0] * place, _CERTAIN if n_positive else -_CERTAIN
        )

    base_rate = n_positive / n_examples
    term_stats_df = (
        filter_training_rows(term_counts)
        .groupBy("term")
        .agg(F.expr("sum(count * label) AS hits"), F.sum("count").alias("n"))
    )
    positives = F.col("hits")
    negatives = F.expr("n - hits")
    n = F.col("n")
    g_statistic = 2 * (
        positives * F.log(positives / n / base_rate)
        + negatives * F.log(F.greatest(negatives, F.lit(1)) / n / (1 - base_rate))
    )
    ranked_terms_df = (
        term_stats_df.where(positives > base_rate * n)
        .where(g_statistic >= _MIN_EVIDENCE)
        .orderBy(g_statistic.desc(), "term")
    )
    terms = [row.term for row in ranked_terms_df.limit(max_terms).collect()]
    if not terms and not place:
        return CategoryClassifier(
            category, [], [], float(np.log(base_rate / (1 - base_rate)))
        )

    def vectorise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            features = _BagOfWords(block["text"]).features(
                terms, _get_previous_probabilities(block)
            )
            yield block.select(["label"]).append_column(
                "features", _to_sparse_vectors(features, len(block), len(terms) + place)
            )

    train_df = filter_training_rows(examples).mapInArrow(
        vectorise, StructType().add("label", "integer").add("features", VectorUDT())
    )
    estimator = LogisticRegression(
        regParam=_RIDGE / n_examples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(
        materialize(
            train_df.repartition(1 + n_examples // _EXAMPLES_PER_TASK), "vectors"
        )
    )
    return CategoryClassifier(
        category, terms, model.coefficients.toArray().tolist(), model.intercept
    )


def _with_out_of_fold(
    examples: DataFrame, without_fold: Sequence[CategoryClassifier]
) -> DataFrame:
    """Append each example's out-of-fold probability to ``earlier``, using the model trained without its fold."""

    def append_predictions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            bag, previous_probs = _BagOfWords(
                block["text"]
            ), _get_previous_probabilities(block)
            fold_probs = np.stack(
                [
                    classifier.probabilities(bag, previous_probs)
                    for classifier in without_fold
                ]
            )
            prob_matrix = np.column_stack(
                [
                    *previous_probs,
                    fold_probs[block["fold"].to_numpy(), np.arange(len(block))],
                ]
            )
            updated_probs = to_list_array(
                prob_matrix.ravel(), prob_matrix.shape[1] * np.arange(len(block) + 1)
            )
            yield block.drop_columns("earlier").append_column("earlier", updated_probs)

    return materialize(
        examples.mapInArrow(append_predictions, examples.schema), "examples"
    )


def _get_previous_probabilities(block: pa.RecordBatch) -> list[np.ndarray]:
    return list(block["earlier"].flatten().to_numpy().reshape(len(block), -1).T)


def _to_sparse_vectors(
    features: tuple[np.ndarray, np.ndarray, np.ndarray], n_rows: int, width: int
) -> pa.Array:
    """Convert a sparse COO matrix to an Arrow array of MLlib sparse vectors."""
    rows, columns, values = features
    order = np.lexsort((columns, rows))
    offsets = sizes_to_offsets(np.bincount(rows, minlength=n_rows))
    header_arrays = [np.zeros(n_rows, np.int8), np.full(n_rows, width, np.int32)]
    data_arrays = [
        to_list_array(columns[order].astype(np.int32), offsets),
        to_list_array(values[order], offsets),
    ]
    vector_type = to_arrow_type(VectorUDT())
    return pa.StructArray.from_arrays(
        [*header_arrays, *data_arrays], [field.name for field in vector_type]
    ).cast(vector_type)


class _BagOfWords:
    """Bag of words for a block of texts. Terms are lowercased alphanumeric tokens and their stems."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_texts(texts)
        self.n_texts = len(texts)
        self._words = WordSpans(data, offsets, _IN_WORD[data])
        tokens = pc.utf8_lower(self._words.vocabulary.cast(pa.string()))
        stems = (
            pc.binary_join_element_wise(pc.utf8_slice_codeunits(tokens, 0, n), "-", "")
            for n in STEM_LENGTHS
        )
        self._forms = pa.concat_arrays([tokens, *stems])

    def terms_by_text(self) -> pa.Array:
        """Return the distinct terms in each text."""
        encoded = self._forms.dictionary_encode()
        rows, columns, _ = self._counts(encoded.indices)
        return to_list_array(
            encoded.dictionary.take(columns),
            sizes_to_offsets(np.bincount(rows, minlength=self.n_texts)),
        )

    def features(
        self, terms: Sequence[str], previous_probs: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return a sparse matrix as (rows, columns, values), with one column per term, then one per previous category.

        Term counts are normalized by text length, since a single occurrence in a long text may be incidental.
        """
        rows, columns, counts = self._counts(
            pc.index_in(self._forms, pa.array(terms, pa.string())).fill_null(-1)
        )
        parts = [
            (
                rows,
                columns,
                np.log1p(counts * 300 / (np.diff(self._words.bounds)[rows] + 100)),
            )
        ]
        for column, probabilities in enumerate(previous_probs, start=len(terms)):
            parts.append(
                (np.arange(self.n_texts), np.full(self.n_texts, column), probabilities)
            )
        return tuple(map(np.concatenate, zip(*parts)))

    def _counts(
        self, form_to_column: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns = form_to_column.to_numpy().reshape(1 + len(STEM_LENGTHS), -1)[
            :, self._words.codes
        ]
        packed_indices, counts = np.unique(
            ((self._words.row << 32) + columns)[columns >= 0], return_counts=True
        )
        return packed_indices >> 32, packed_indices & 0xFFFFFFFF, counts
