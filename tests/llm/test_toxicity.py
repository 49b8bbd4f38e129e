import pytest
from pyspark.sql import functions as F

from pergola.llm import toxicity
from pergola.llm.queries import CATEGORIES
from pergola.llm.toxicity import ClassifierChain, CategoryClassifier, train_chain
from tests.llm.corpora import (
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_data_dir

LABEL_SCHEMA = "doc_id long, rude int, hostile int"


def test_holdout_has_high_recall_and_low_false_positive_rate(spark):
    # Smaller scale factors have only two or three documents labeled toxic in some languages.
    data_dir = get_data_dir("sf0.1")
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").join(
        documents_df, "doc_id"
    )
    is_holdout = F.pmod(F.crc32("text"), F.lit(4)) == 0
    chain = train_chain(documents_df, labels_df.filter(~is_holdout), CATEGORIES)
    assert ClassifierChain.from_json(chain.to_json()) == chain

    evaluation_df = chain.score(documents_df).join(
        labels_df.filter(is_holdout).selectExpr("doc_id", "toxic AS truth"), "doc_id"
    )
    positive_rate_by_label = dict(
        evaluation_df.groupBy("truth").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01


def test_downstream_classifier_uses_upstream_probability(spark):
    # "grumbug" is a made-up insult.
    chain = ClassifierChain(
        (
            CategoryClassifier("rude", ["grumbug"], [9.0], -4.0),
            CategoryClassifier("hostile", [], [10.0], -5.0),
        )
    )
    scored_df = chain.score(
        create_documents_df(spark, [(1, "You GRUMBUG!"), (2, "good day"), (3, None)])
    )
    assert_rows(
        scored_df,
        "doc_id rude hostile",
        [(1, True, True), (2, False, False), (3, False, False)],
    )


def test_downstream_classifiers_train_on_out_of_fold_probabilities(spark, monkeypatch):
    # Each synthetic text appears ten times and shares no words with the others, so only a model
    # trained on that text can predict its label.
    rows = [
        (n, " ".join(chr(0x4E00 + 20 * (n // 10) + k) for k in range(20)))
        for n in range(300)
    ]
    labels_df = spark.createDataFrame(
        [(n, n // 10 % 2, n // 10 % 2) for n in range(300)], LABEL_SCHEMA
    )
    out_of_fold_dfs = []
    original_fn = toxicity._with_out_of_fold
    monkeypatch.setattr(
        toxicity,
        "_with_out_of_fold",
        lambda *args: out_of_fold_dfs.append(original_fn(*args)) or out_of_fold_dfs[-1],
    )

    chain = train_chain(
        create_documents_df(spark, rows), labels_df, ["rude", "hostile"]
    )
    assert_rows(
        chain.score(create_documents_df(spark, rows)),
        "doc_id rude",
        [(n, n // 10 % 2 == 1) for n in range(300)],
    )
    assert out_of_fold_dfs[0].selectExpr("max(earlier[0])").first()[0] < 0.5


def test_training_sample_respects_limit(spark):
    documents_df = create_documents_df(
        spark, [(n // 2, generate_text(n, 5)) for n in range(80)]
    )
    labels_df = spark.createDataFrame([(n, 1, 0) for n in range(40)], LABEL_SCHEMA)
    assert (
        toxicity._sample_training_examples(
            documents_df, labels_df, ["rude"], 3, limit=25
        ).count()
        == 25
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_scores_every_row_with_edge_case_documents_and_labels(spark, rows):
    edge_case_labels = [
        (1, 1, 0),
        (2, None, None),
        (8, 0, 0),
        (8, 1, None),
        (None, 1, 1),
        (10, 0, 0),
        (13, 0, 0),
        (99, 1, 1),
    ]
    documents_df = create_documents_df(spark, rows)
    chain = train_chain(
        documents_df,
        spark.createDataFrame(edge_case_labels, LABEL_SCHEMA),
        ["rude", "hostile"],
    )
    scored_df = chain.score(documents_df).withColumn(
        "defined", F.col("rude_probability").between(0, 1)
    )
    assert_rows(
        scored_df,
        "doc_id hostile defined",
        [(doc_id, False, True) for doc_id, _ in rows],
    )
