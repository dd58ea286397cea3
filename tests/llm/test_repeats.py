"""Test substring deduplication against a brute-force, set-based reference implementation."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panewise.llm import arrays, queries, repeats, suffix_sort
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)


def reference_remove_repeats(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            tuple(m.span() for m in re.finditer(b"x+", mask)),
            deduped,
        )
    return [(doc_id, *results[doc_id]) for doc_id, _ in rows]


def run_repeat_removal(spark, rows, **options):
    result = repeats.remove_duplicate_substrings(
        make_documents_df(spark, rows), **options
    ).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(r.removed), bytes(r.kept)) for r in result
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"ab" * 9, b"a" * 40, b"\xff"]), min_size=1)
)
def test_sort_suffixes_returns_suffix_array(parts):
    data = b"".join(parts)
    order = suffix_sort.sort_suffixes(
        arrays.pack_byte_grams(np.frombuffer(data, np.uint8)), len(data)
    )
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])


def test_sort_suffixes_sorts_large_input_to_requested_depth():
    data = "".join(
        random.Random(1).choices([generate_text(i, 12) for i in range(20)], k=2000)
    ).encode()
    order = suffix_sort.sort_suffixes(
        arrays.pack_byte_grams(np.frombuffer(data, np.uint8)), 100
    )
    assert [data[i : i + 100] for i in order] == sorted(
        data[i : i + 100] for i in range(len(data))
    )


@pytest.mark.parametrize(("length", "max_bucket"), [(100, 2048), (100, 3), (20, 5)])
def test_shared_passages_periodic_text_and_edge_cases_match_reference(
    spark, many_tasks, length, max_bucket
):
    rng = random.Random(length)
    passages = [generate_text(i, 60, "cc") for i in range(4)] + [
        "a" * 300,
        "ab\x00" * 100,
    ]
    rows = [row for row in EDGE_CASE_ROWS if length == 100 or row[0] != 9007]
    for doc_id in rng.sample(range(1000), 150):
        suffixes = (
            rng.choice(passages)[rng.randrange(40) :] for _ in range(rng.randint(1, 4))
        )
        sizes = (length - 1, length, length + 1, 300)
        rows.append(
            (
                doc_id,
                generate_text(doc_id, doc_id % 4).join(
                    s[: rng.choice(sizes)] for s in suffixes
                ),
            )
        )
    actual = run_repeat_removal(spark, rows, length=length, max_bucket=max_bucket)
    assert actual == Counter(reference_remove_repeats(rows, length))


def test_documents_with_same_id_keep_one_copy_of_shared_passage(spark):
    passage = generate_text(1, 50)
    actual = run_repeat_removal(spark, [(1, f"x{passage}"), (1, f"y{passage}")])
    assert sorted(len(deduped) for *_, deduped in actual) == [1, len(passage) + 1]


def test_long_single_character_run_keeps_first_byte(spark):
    size = 2_000_000
    assert run_repeat_removal(spark, [(1, "=" * size)]) == Counter(
        [(1, size, ((1, size),), b"=")]
    )


def test_empty_input(spark):
    assert not run_repeat_removal(spark, [])


def test_sample_digests_match_reference(spark, samples):
    rows = read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in reference_remove_repeats(rows, 100)
    ]
    result_df = queries.repeated_bytes(spark, str(samples / "sf0.01"))
    assert sorted(result_df.collect()) == sorted(expected)
