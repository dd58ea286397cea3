"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panewise.llm import decontamination, queries
from panewise.llm.decontamination import BenchmarkIndex, ContaminationConfig, Shingles
from panewise.llm.hamming_index import HammingIndex, hamming_distance
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    generate_text,
    read_sample_rows,
)

BENCHMARK_ITEMS = [
    (i, generate_text(100 + i, n_words))
    for i, n_words in enumerate([12, 30, 30, 70, 120, 3])
]


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


def weighted_shingles(words):
    shingles = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return Counter(
        {shingle: n * len("".join(shingle)) for shingle, n in shingles.items()}
    )


def reference_simhash(words):
    shingles = Shingles.of(pa.array([" ".join(words)]), 5)
    weighted_hashes = list(zip(shingles.hashes.tolist(), shingles.weights.tolist()))
    return sum(
        (sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) > 0) << bit
        for bit in range(64)
    )


def reference_best_window(words, item_words, radius):
    matches = []
    item_shingles = weighted_shingles(item_words)
    for start in range(max(len(words) - len(item_words), 0) + 1):
        window = words[start : start + len(item_words)]
        similarity = (weighted_shingles(window) & item_shingles).total() / (
            weighted_shingles(window) | item_shingles
        ).total()
        if similarity >= 0.8:
            distance = (
                reference_simhash(window) ^ reference_simhash(item_words)
            ).bit_count()
            matches += [(similarity, distance, start, len(window))] * (
                distance <= radius
            )
    return max(matches, key=lambda match: match[0], default=None)


@pytest.mark.parametrize("radius", [0, 3, 9, 15, 22])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(200)]
    masks = [
        sum(1 << b for b in rng.sample(range(64), radius + i % 2)) for i in range(1000)
    ]
    probes = np.array(
        [indexed[i % 200] ^ m for i, m in enumerate(masks)], np.uint64
    ).view(np.int64)
    indexed, groups = np.array(indexed, np.uint64).view(np.int64), np.arange(1000) % 3
    matches = HammingIndex(indexed, groups[:200], radius).search(probes, groups)
    expected_mask = (hamming_distance(probes[:, None], indexed) <= radius) & (
        groups[:, None] == groups[:200]
    )
    assert expected_mask.any() and sorted(zip(*matches)) == sorted(
        zip(*np.nonzero(expected_mask))
    )


@pytest.mark.parametrize("radius", [6, 15])
def test_pruned_window_search_matches_brute_force(radius):
    rng, texts = random.Random(5), []
    for i in range(120):
        passage = BENCHMARK_ITEMS[i % len(BENCHMARK_ITEMS)][1].split()[
            rng.choice([0, 0, 1, 4]) :
        ]
        for _ in range(rng.choice([0, 1, 1, 2])):
            position = rng.randrange(len(passage) + 1)
            passage[position : position + rng.randint(0, 1)] = ["other"] * rng.randint(
                0, 1
            )
        context = generate_text(i, rng.choice([0, 9, 30])).split()
        texts.append(" ".join(context[:4] + passage + context[4:]) or "x")
    index = BenchmarkIndex(
        pa.array([text for _, text in BENCHMARK_ITEMS]),
        ContaminationConfig(radius=radius),
    )
    actual = {
        row[:2]: row[2:] for row in zip(*index.best_windows(pa.array(texts)).values())
    }
    expected = {
        (text_index, item_id): window
        for text_index, text in enumerate(texts)
        for item_id, passage in BENCHMARK_ITEMS
        if (window := reference_best_window(text.split(), passage.split(), radius))
    }
    assert actual == expected and any(
        0.8 < window[0] < 0.95 for window in expected.values()
    )


@pytest.mark.parametrize("shard_bytes", [2**20, 1200])
def test_handles_edge_case_rows_and_obfuscated_passages(spark, shard_bytes):
    obfuscated = " | ".join(
        f"{word.upper()}!!" for word in BENCHMARK_ITEMS[1][1].split()
    )
    contaminated_rows = [
        (1, f"{generate_text(1, 300_000)}\n{BENCHMARK_ITEMS[3][1]}", [3]),
        (2, f"{generate_text(2, 9)} {obfuscated} {BENCHMARK_ITEMS[0][1]}", [0, 1]),
        (3, BENCHMARK_ITEMS[5][1], [5]),
        (None, BENCHMARK_ITEMS[2][1], [2]),
        (9008, BENCHMARK_ITEMS[4][1], [4]),
        (4, f"{BENCHMARK_ITEMS[5][1]} and more words", [5]),
    ]
    rows = contaminated_rows + [(*row, []) for row in EDGE_CASE_ROWS]
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    benchmark_df = make_benchmark_df(
        spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], (7, None), (8, ""), (None, "?!")]
    )
    results = decontamination.flag_contamination(
        docs_df, benchmark_df, ContaminationConfig(shard_bytes=shard_bytes)
    ).collect()
    summary = Counter(
        (r.doc_id, r.contaminated, *(x.item_id for x in r.leaks)) for r in results
    )
    assert summary == Counter(
        (doc_id, bool(item_ids), *item_ids) for doc_id, _, item_ids in rows
    )

    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        r[:2] for r in rows if not r[2]
    )


def test_short_items_are_found_inside_longer_texts():
    items = [
        "red",
        "Red fox!",
        "red fox",
        "fox ran off",
        "the red fox ran",
        "off the",
        None,
    ]
    texts = [
        "So the RED fox ran off.",
        "the reddish fox ran",
        "a red, red fox",
        "fox",
        None,
    ]
    matches = BenchmarkIndex(pa.array(items), ContaminationConfig()).best_windows(
        pa.array(texts)
    )
    expected_spans = [
        (0, 0, 2, 1),
        (0, 1, 2, 2),
        (0, 2, 2, 2),
        (0, 3, 3, 3),
        (0, 4, 1, 4),
    ]
    expected_spans += [(2, 0, 1, 1), (2, 1, 2, 2), (2, 2, 2, 2)]
    assert sorted(zip(*matches.values())) == [
        (t, i, 1.0, 0, *span) for t, i, *span in expected_spans
    ]


def test_items_without_spaces_are_found_inside_longer_texts(spark):
    # Synthetic benchmark questions.
    items = [
        "哪一条河流经这座城市？",
        "このコーヒーはいくらですか",
        "แม่น้ำสายใดยาวที่สุด",
        "长江",
    ]
    texts = [f"请回答{item}然后继续" for item in items] + ["请回答这座山有多长然后继续"]
    docs_df, items = make_documents_df(spark, enumerate(texts)), make_benchmark_df(
        spark, enumerate(items)
    )
    results = sorted(decontamination.flag_contamination(docs_df, items).collect())
    leaks = [
        [(x.item_id, x.similarity, x.first_word) for x in row.leaks] for row in results
    ]
    assert leaks == [[(i, 1.0, 3)] for i in range(4)] + [[]]
    assert [
        row.doc_id
        for row in decontamination.drop_contaminated(docs_df, items).collect()
    ] == [4]


def test_handles_empty_inputs(spark):
    assert (
        decontamination.flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert (
        decontamination.drop_contaminated(
            make_documents_df(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
        ).count()
        == 6
    )


def test_detects_all_exact_matches_in_sample_data(spark, samples):
    texts = dict(read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text"))
    items = dict(read_sample_rows(samples / "sf0.01", "benchmark", "item_id", "text"))
    rows = queries.benchmark_leaks(spark, str(samples / "sf0.01")).collect()
    detected = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    exact_matches = {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    assert (
        len(rows) == len(texts)
        and exact_matches
        and exact_matches <= detected
        and len(detected) < 1.2 * len(exact_matches)
    )
