import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pergola.llm import components
from pergola.llm import simhash as near_dedup
from pergola.llm.components import connected_components
from pergola.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
    link_fingerprints,
)
from pergola.llm.vantage import (
    find_close_pairs,
    find_component_roots,
    fit_shards,
    route_to_shards,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_rows,
    create_documents_df,
    parametrize_corpora,
    track_lookup_skew,
    split_words,
)


def simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(points, max_distance):
    rows, columns = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    return set(zip(points[rows].tolist(), points[columns].tolist()))


def roots_by_flooding(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def make_clustered_points():
    """Generate 64-bit fingerprints: uniform random points, chains of near neighbors, and one dense cluster."""
    rng = random.Random(0)

    def flip_random_bits(point, n_flips):
        return point ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))

    points = [rng.getrandbits(64) for _ in range(1500)]
    points += [flip_random_bits(points[0], rng.randint(1, 4)) for _ in range(1500)]
    for _ in range(1500):
        points.append(
            flip_random_bits(
                points[-1] if rng.random() < 0.9 else rng.choice(points),
                rng.randint(1, 3),
            )
        )
    return np.unique(np.array(points, np.uint64))


@parametrize_corpora
def test_components_match_brute_force(spark, rows):
    fingerprints = [simhash(text) for _, text in rows]
    roots = roots_by_flooding(
        fingerprints,
        find_pairs_within_distance(np.unique(np.array(fingerprints, np.uint64)), 2),
    )
    doc_ids_by_root = {root: [] for root in roots.values()}
    for (doc_id, _), fp in zip(rows, fingerprints):
        doc_ids_by_root[roots[fp]] += [doc_id] * (doc_id is not None)
    min_id_by_root = {
        root: min(doc_ids, default=None) for root, doc_ids in doc_ids_by_root.items()
    }

    documents_df = create_documents_df(spark, rows)
    expected = [
        (doc_id, fp - (fp >> 63 << 64), min_id_by_root[roots[fp]])
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert_rows(
        find_near_duplicates(documents_df), "doc_id fingerprint component_id", expected
    )
    assert_rows(
        drop_near_duplicates(documents_df),
        "doc_id",
        [(doc_id,) for doc_id in min_id_by_root.values()],
    )


def test_large_duplicate_group_does_not_cause_skew(spark, many_partitions, monkeypatch):
    skew_ratios = track_lookup_skew(monkeypatch, near_dedup)
    rows = [(n if n % 2 else None, "one and the same text") for n in range(6000)]
    assert_rows(
        find_near_duplicates(create_documents_df(spark, rows)),
        "doc_id component_id",
        [(n, 1) for n, _ in rows],
    )
    assert skew_ratios[-1] < 0.4


def test_fingerprints_are_never_broadcast(spark, capsys):
    result_df = find_near_duplicates(
        create_documents_df(spark, [(1, "a b c"), (2, "a b c"), (3, "d e f")])
    )
    result_df.collect()
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_bit_counts_do_not_overflow_on_long_text(spark):
    documents_df = create_documents_df(spark, [(1, "a " * 140_000), (2, "a a a")]).toDF(
        "doc_id", "body", "n_chars", *CONFLICTING_COLUMNS
    )
    assert documents_df.select(fingerprint("body")).distinct().count() == 1


@pytest.mark.parametrize("reach", [0, 1, 2, 3])
def test_vp_tree_search_matches_brute_force(reach):
    points = make_clustered_points()
    expected = find_pairs_within_distance(points, reach)
    assert {
        pair
        for left, right in find_close_pairs(points, reach)
        for pair in zip(left.tolist(), right.tolist())
    } == expected
    assert find_component_roots(points, reach).tolist() == list(
        roots_by_flooding(points.tolist(), expected).values()
    )


def test_sharding_colocates_close_pairs_and_bounds_shard_size():
    points = make_clustered_points()
    shards = [
        shard
        for _, shard in route_to_shards(points, fit_shards(points[::5], 2, 40, 1000), 2)
    ]
    assert set().union(
        *(find_pairs_within_distance(shard, 2) for shard in shards)
    ) == find_pairs_within_distance(points, 2)
    assert max(map(len, shards)) < len(points) / 5


def test_components_across_many_shards_match_brute_force(spark, many_partitions):
    points = make_clustered_points()
    signed = dict(zip(points.tolist(), points.view(np.int64).tolist()))
    roots = roots_by_flooding(
        signed.values(),
        [
            (signed[src], signed[dst])
            for src, dst in find_pairs_within_distance(points, 2)
        ],
    )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": points.view(np.int64)})
    )
    edges_df = link_fingerprints(fingerprints_df, 2, shard_points=400)
    assert_rows(
        connected_components(edges_df),
        "node root",
        [pair for pair in roots.items() if pair[0] != pair[1]],
    )


def test_finds_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in (*range(1001, 1200), 2000)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")),
        "node root",
        expected,
    )


def test_high_degree_node_does_not_cause_skew(spark, many_partitions, monkeypatch):
    skew_ratios = track_lookup_skew(monkeypatch, components)
    roots_df = connected_components(spark.range(6000).selectExpr("id", "1L AS hub"))
    assert_rows(roots_df, "node root", [(node, 0) for node in range(1, 6000)])
    assert max(skew_ratios) < 0.4
