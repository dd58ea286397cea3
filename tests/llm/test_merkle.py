"""Tests for Merkle fingerprints, using a reference tree and paragraph and sentence overlap."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panewise.llm import merkle, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    generate_text,
    has_python_step,
    read_sample_rows,
)


def digest(level, content):
    return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()


def split_sentences(paragraphs):
    return {sentence for paragraph in paragraphs for sentence in paragraph.split(".")}


def reference_merkle_root(text):
    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf := digest("paragraph", paragraph))
        if not paragraph or leaf[0] in "01":
            sections.append("")
    return digest(
        "document", "".join(digest("section", leaves) for leaves in sections if leaves)
    )


def compare_versions(spark, pairs):
    pairs_df = make_df(spark, pairs, old=pa.string(), new=pa.string())
    diff = merkle.compare_trees(
        *(merkle.build_merkle_tree(F.col(name)) for name in ("old", "new"))
    )
    return pairs_df.select("old", "new", diff).collect()


def test_sample_roots_match_reference_implementation(spark, samples):
    trees_df = queries.document_trees(spark, str(samples / "sf0.001"))
    rows = read_sample_rows(samples / "sf0.001", "documents", "doc_id", "text")
    assert dict(trees_df.drop("tree").collect()) == {
        i: reference_merkle_root(text) for i, text in rows
    }
    assert not has_python_step(trees_df)


def test_handles_edge_case_rows_and_empty_input(spark):
    roots = (
        merkle.fingerprint_documents(make_documents_df(spark, EDGE_CASE_ROWS))
        .drop("tree")
        .collect()
    )
    assert Counter(roots) == Counter(
        (i, reference_merkle_root(text)) for i, text in EDGE_CASE_ROWS
    )
    assert merkle.fingerprint_documents(make_documents_df(spark, [])).count() == 0


def test_edits_are_paragraphs_missing_from_old_text(spark):
    rng, paragraphs = random.Random(3), [
        "",
        "😀 é",
        *(generate_text(i, i) for i in range(1, 25)),
    ]
    paragraphs += [
        delimiter.join(rng.choices(paragraphs[:9], k=4))
        for delimiter in (". ", "?!", "。", ".\r") * 4
    ]
    pairs = [(None, ""), ("a", None), ("a\nb", "b\na"), ("a\na", "a\na\na")]
    for _ in range(60):
        old = rng.choices(paragraphs, k=rng.randint(1, 70))
        edit_index = rng.randrange(len(old))
        inserted = rng.choices(paragraphs, k=rng.randint(0, 3))
        new = old[:edit_index] + inserted + old[edit_index + rng.randint(0, 2) :]
        pairs.append(("\n".join(old), "\n".join(new)))
    for old, new, diff in compare_versions(spark, pairs):
        old, new = old or "", new or ""
        before, after = Counter(old.split("\n")), Counter(new.split("\n"))
        shared_chars = sum(
            len(paragraph) + 1 for paragraph in (before & after).elements()
        )
        shared_chars += sum(
            map(len, split_sentences(before - after) & split_sentences(after - before))
        )
        assert diff.equal == (old == new)
        assert diff.likeness == pytest.approx(
            2 * shared_chars / (len(old) + len(new) + 2)
        )
        assert Counter(new[start:end] for start, end in diff.edits) == after - before


def test_unchanged_sentences_in_edited_paragraph_count_towards_similarity(spark):
    [(_, new, diff)] = compare_versions(
        spark, [("One. Two. Six. Ten.", "One. 222. Six. Ten.")]
    )
    assert (diff.equal, diff.likeness, diff.edits) == (False, 0.55, [(0, len(new))])


def test_handles_paragraph_with_many_sentences(spark):
    text = "".join(f" Sentence {i}." for i in range(200_000))
    [(_, _, diff)] = compare_versions(spark, [(text, f"New.{text}")])
    assert diff.likeness == 2 * len(text.replace(".", "")) / len(
        f"{text}\nNew.{text}\n"
    )


def test_locates_single_insertion_among_many_paragraphs(spark):
    lines = [f"line {i}" for i in range(50_000)]
    edited = "\n".join([*lines[:700], "inserted", *lines[700:]])
    [(_, _, diff)] = compare_versions(spark, [("\n".join(lines), edited)])
    assert diff.edits == [(edited.index("inserted"), edited.index("inserted") + 8)]
