"""Tests for packing: length buckets against brute force, and token round trips through batches."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panewise.llm import packing, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)

HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9
)
WHITESPACE_TEXT = "a  b \n c\xa0 d \u2003e it 's  ' s <|endoftext|> 12 ¡x \x1c y \t"


@pytest.fixture(scope="module")
def tokenizer():
    return queries.read_tokenizer()


def total_padding(histogram, bounds):
    return sum(
        n * (min(b for b in bounds if b >= length) - length)
        for length, n in histogram.items()
    )


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(1, 5))
def test_bucket_bounds_minimise_padding(histogram, n_buckets):
    candidates = combinations(histogram, min(n_buckets, len(histogram)) - 1)
    bounds = packing.compute_bucket_bounds(histogram, n_buckets)
    assert len(bounds) <= n_buckets and bounds == sorted(set(bounds))
    min_padding = min(
        total_padding(histogram, [*candidate, max(histogram)])
        for candidate in candidates
    )
    assert total_padding(histogram, bounds) == min_padding


def test_batches_contain_every_token_once_within_token_budget(
    spark, samples, many_tasks, tokenizer
):
    rows = read_sample_rows(samples / "sf0.001", "documents", "doc_id", "text")
    rows += [*EDGE_CASE_ROWS, (-1, WHITESPACE_TEXT)]
    encoding = tokenizer.encoding()
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*encoding.encode_ordinary(text or ""), tokenizer.end_of_text]
        expected.update(
            (doc_id, i, tuple(token_ids[i : i + 512]))
            for i in range(0, len(token_ids), 512)
        )
    packed_df = packing.pack_documents(
        make_documents_df(spark, rows), tokenizer, 512, 6, 2000
    )
    packed_rows = packed_df.collect()
    decoded = (
        (r.doc_id, r.first_token, tuple(np.frombuffer(r.token_ids, "<u2")))
        for r in packed_rows
    )
    assert Counter(decoded) == expected

    bounds = packing.compute_bucket_bounds(
        Counter(row.n_tokens for row in packed_rows), 6
    )
    batches = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.slot):
        tightest_bound = min(bound for bound in bounds if bound >= row.n_tokens)
        assert row.padded_length == bounds[row.bucket] == tightest_bound
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_lengths = []
    for batch in packing.build_padded_batches(packed_df, tokenizer).collect():
        batch_rows = batches.pop(batch.batch_id)
        matrix = np.frombuffer(batch.token_ids, "<u2").reshape(
            len(batch_rows), batch.padded_length
        )
        assert matrix.size <= 2000 and [row.slot for row in batch_rows] == list(
            range(len(batch_rows))
        )
        for row, token_ids in zip(batch_rows, matrix):
            assert token_ids[: row.n_tokens].tobytes() == row.token_ids
            assert (token_ids[row.n_tokens :] == tokenizer.end_of_text).all()
        partial_batch_lengths += [batch.padded_length] * (
            matrix.size + batch.padded_length <= 2000
        )
    assert not batches and len(partial_batch_lengths) == len(set(partial_batch_lengths))


def test_long_whitespace_run_round_trips(spark, tokenizer):
    text = " " * 1_100_000 + "x"
    rows = sorted(
        packing.pack_documents(
            make_documents_df(spark, [(1, text)]), tokenizer
        ).collect()
    )
    token_ids = np.frombuffer(b"".join(row.token_ids for row in rows), "<u2")
    assert tokenizer.encoding().decode(token_ids[:-1].tolist()) == text


def test_output_is_independent_of_partitioning(spark, tokenizer):
    docs_df = make_documents_df(
        spark, [(i, generate_text(i % 7, 5 + i % 7)) for i in range(300)]
    )
    expected = sorted(packing.pack_documents(docs_df, tokenizer, 64, 3, 256).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        actual = packing.pack_documents(
            docs_df.coalesce(1), tokenizer, 64, 3, 256
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert expected == sorted(actual)


def test_handles_empty_input_and_rejects_budget_below_max_length(spark, tokenizer):
    assert (
        packing.pack_documents(make_documents_df(spark, []), tokenizer).collect() == []
    )
    with pytest.raises(ValueError):
        packing.pack_documents(
            make_documents_df(spark, []), tokenizer, max_length=64, token_budget=63
        )
