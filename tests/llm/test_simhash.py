"""Test SimHash near-duplicate detection and connected components against brute force."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from panewise.llm import queries, simhash
from panewise.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    min_doc_ids = {}
    for component in find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 3)
    ):
        ids = [
            doc_id
            for doc_id, fp in doc_fingerprints
            if fp in component and doc_id is not None
        ]
        min_doc_ids.update(dict.fromkeys(component, min(ids, default=None)))
    return [(doc_id, fp, min_doc_ids[fp]) for doc_id, fp in doc_fingerprints]


def test_sample_components_match_brute_force(spark, samples):
    expected = reference_components(
        read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text")
    )
    actual = queries.simhash_components(spark, str(samples / "sf0.01")).collect()
    assert sorted(actual) == sorted(
        (i, f"{fp:016x}", component_id) for i, fp, component_id in expected
    )


def test_finds_and_drops_near_duplicates_with_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + [
        (i, f"{generate_text(1, 900)} {generate_text(i, 2)}") for i in range(30)
    ]
    docs_df = make_documents_df(spark, rows)
    expected = reference_components(rows)
    actual = simhash.find_near_duplicates(docs_df).collect()
    assert Counter(
        (i, fp % 2**64, component_id) for i, fp, component_id in actual
    ) == Counter(expected)
    assert len({fp for _, fp, component_id in expected if component_id == 0}) > 1

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    component_ids = {component_id for *_, component_id in expected}
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(component_ids)


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(0, 4096), (3, 4096), (3, 4), (5, 16)]
)
def test_near_duplicate_edges_preserve_connectivity_across_tile_sizes(
    spark, many_tasks, distance, tile_size
):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [150] + [2] * 300:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                (centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
            )
    fingerprints = [fp - 2**63 for fp in fingerprints]
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges_df = simhash.find_near_duplicate_edges(df, distance, tile_size)
    pairs = find_close_pairs(fingerprints, distance)
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(fingerprints, pairs)


@pytest.mark.parametrize("width", [4, 16, 21, 32])
def test_every_word_is_within_covering_radius_of_a_codeword(width):
    assert all(simhash.HammingCover(0, width).flips(simhash.COVERING_RADIUS))


def test_connected_components_handles_long_paths_and_large_stars(spark):
    nodes = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[101:200]),
    ]
    edges += zip(nodes[200::2], nodes[201::2])
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), names=["node", "other"])
    )
    roots = connected_components(edges_df, task_links=30).collect()
    assert find_connected_components(nodes, roots) == find_connected_components(
        nodes, edges
    )
    assert len(dict(roots)) == len(roots) and not set(dict(roots)) & set(
        dict(roots).values()
    )


def test_connected_components_coalesces_only_a_small_fraction_of_edges(
    spark, many_tasks, monkeypatch
):
    nodes = random.Random(2).sample(range(-(10**6), 10**6), 6000)
    edges = [
        pair for i in range(0, 6000, 6) for pair in combinations(nodes[i : i + 6], 2)
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), names=["node", "other"])
    )
    row_counts = []
    original_coalesce = type(edges_df).coalesce

    def coalesce_spy(df, num_partitions):
        row_counts.append(df.count())
        return original_coalesce(df, num_partitions)

    monkeypatch.setattr(type(edges_df), "coalesce", coalesce_spy)
    roots = connected_components(edges_df.repartition(4)).collect()
    assert find_connected_components(nodes, roots) == find_connected_components(
        nodes, edges
    )
    assert len(roots) == 5000 and len(set(dict(roots).values())) == 1000
    assert max(row_counts) < len(edges) / 10
