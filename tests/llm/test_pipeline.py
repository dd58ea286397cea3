"""Per-stage and end-to-end tests for the corpus pipeline. The card number is synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panewise.llm import queries
from panewise.llm.frames import materialise
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    make_df,
    generate_text,
)

ITEM = generate_text(500, 30)
CARD = "4111111111111111"
CLEAN_DOCS = [
    (i, generate_text(100 + i, 600, lang), lang)
    for i, lang in enumerate([*SYLLABLES] * 20)
]
INJECTED_DOCS = [
    (101, "Это предложение написано на другом языке. " * 50, None),
    (102, CLEAN_DOCS[0][1], "aa"),
    (103, CLEAN_DOCS[3][1].upper() + " ka", "aa"),
    (104, f"{generate_text(504, 300)} {ITEM} {generate_text(505, 300)}", "aa"),
    (105, f"{generate_text(506, 600)} {CARD}", "aa"),
]


def stored(spark, data_dir, rows):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_df(spark, [(1, ITEM)], item_id=pa.int64(), text=pa.string())
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return queries.read_table(spark, str(data_dir), "documents")


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    stored(spark, tmp_path, CLEAN_DOCS + INJECTED_DOCS)
    tokens_by_doc = defaultdict(list)
    for row in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc[row.doc_id] += np.frombuffer(row.token_ids, "<u2").tolist()
    encoding = queries.read_tokenizer().encoding()
    texts = {
        doc_id: encoding.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    pseudonymised = texts.pop(105)
    assert (
        pseudonymised[:-16] == INJECTED_DOCS[-1][1][:-16]
        and pseudonymised[-16:].isdigit()
        and CARD not in pseudonymised
    )
    assert texts == {doc_id: text for doc_id, text, _ in CLEAN_DOCS}


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [9001, 9002, 9003, 9006]),
        ("simhash_near_dedup", [9002, 9003, 9008]),
        ("benchmark_decontamination", []),
        ("pii", []),
    ],
)
def test_stage_preserves_columns_and_drops_only_expected_edge_case_rows(
    spark, tmp_path, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = stored(spark, tmp_path, EDGE_CASE_ROWS)
    result_df = stage(spark, docs_df, str(tmp_path))
    before = Counter(docs_df.collect())
    after = Counter(result_df.collect())
    assert result_df.columns == docs_df.columns and not after - before
    assert sorted(row.doc_id for row in (before - after).elements()) == dropped


def test_packing_stage_keeps_all_edge_case_rows(spark, tmp_path):
    packed_df = corpus_pipeline.pack_into_batches(
        spark, make_documents_df(spark, EDGE_CASE_ROWS), str(tmp_path)
    )
    first_chunks = packed_df.filter("first_token = 0").select("doc_id").collect()
    assert Counter(first_chunks) == Counter(row[:1] for row in EDGE_CASE_ROWS)


def test_all_stages_tolerate_invalid_utf8(spark, tmp_path):
    # Deliberately append an invalid UTF-8 byte to each text.
    corrupted_text = F.expr("string(concat(binary(text), X'FF'))")
    docs_df = stored(spark, tmp_path, CLEAN_DOCS[:6]).withColumn("text", corrupted_text)
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialise(stage(spark, docs_df, str(tmp_path)), name)
    assert docs_df.select("doc_id").distinct().count() == 6


def test_pipeline_handles_empty_input(spark, tmp_path):
    stored(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
