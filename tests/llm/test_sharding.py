from collections import Counter

import pytest

from pergola.llm.sharding import assign_shards, build_maglev_table, write_shards
from tests.llm.corpora import assert_rows, create_documents_df, parametrize_corpora


def test_maglev_table_is_balanced_and_independent_of_shard_order():
    table = build_maglev_table([5, 1, 9], 101)
    assert sorted(Counter(table).values()) == [
        33,
        34,
        34,
    ] and table == build_maglev_table([9, 5, 1], 101)


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_maglev_table(range(64))
    after = build_maglev_table(range(1, 64))
    assert sum(old not in (0, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), ([1, 1], 7), ([1], 9), ([1], 1), (range(8), 7)]
)
def test_maglev_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_maglev_table(shards, size)


@parametrize_corpora
def test_writes_each_row_once_to_assigned_shard(spark, tmp_path, rows):
    documents_df = create_documents_df(spark, rows)
    documents_df = documents_df.toDF(*documents_df.columns[:-2], "slot", "Shard")
    written_df = write_shards(
        assign_shards(documents_df, range(5), 101), str(tmp_path / "shards")
    )
    assert_rows(written_df, "doc_id text", rows)
    table = build_maglev_table(range(5), 101)
    written_rows = written_df.collect()
    assert all(row.shard == table[row.slot] for row in written_rows)
    rows_with_id = [row for row in written_rows if row.doc_id is not None]
    assert len({(row.doc_id, row.slot) for row in rows_with_id}) == len(
        {row.doc_id for row in rows_with_id}
    )


def test_distributes_duplicates_evenly_without_shuffle_or_python_udf(spark):
    sharded_df = assign_shards(
        spark.range(40_000).selectExpr("id AS doc_id", "'copy' AS text"), range(8)
    )
    assert all(
        4700 < row["count"] < 5300
        for row in sharded_df.groupBy("shard").count().collect()
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not any(
        node in plan for node in ("hashpartitioning", "Python", "RDD")
    )
