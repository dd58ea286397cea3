"""Ready-to-run queries that apply the corpus operators to a folder of Parquet tables.

Each query takes ``(spark, folder)``. The folder contains these tables, stored as ``NAME.parquet``:
``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.llm import (
    decontamination,
    language_id,
    lm_scoring,
    merkle,
    packing,
    pseudonyms,
    repeats,
    secret_scan,
    simhash,
    url_rules,
)
from panewise.llm.frames import salted_lookup_join
from panewise.llm.tokens import Tokenizer
from panewise.llm.url_rules import SiteRule
from panewise.session import repartition_if_few_splits

KEY_SETTING = "spark.panewise.pseudonym.secret"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Explicit allow/block rules, which take precedence over mined URL rules.
SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning it if needed to use all cores."""
    return repartition_if_few_splits(read_table(spark, folder, "documents"))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key. If unset, log a warning and use a public key."""
    if key := spark.conf.get(KEY_SETTING, None):
        return key.encode()
    logging.getLogger(__name__).warning(
        "%s is not set: anyone can undo pseudonyms", KEY_SETTING
    )
    return b"a public key, for trials only"


def read_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using site rules and rules mined from toxic or low-quality pages.

    Pages are joined to labels on ``doc_id``, which is parsed from the last number in the URL path.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    is_bad = F.max(F.greatest(F.col("toxic") == 1, F.col("quality") == 0))
    labels = (
        read_table(spark, folder, "labels").groupBy("doc_id").agg(is_bad.alias("bad"))
    )
    path_doc_id = F.regexp_extract(
        url_rules.url_path(F.col("url")), r"(?<!\d)(\d++)\D*+\z", 1
    )
    labelled_df = salted_lookup_join(
        pages.withColumn("doc_id", path_doc_id.try_cast("long")), labels, "doc_id"
    )
    return url_rules.filter_urls(
        pages, url_rules.mine_block_rules(labelled_df), SITE_RULES
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate component."""
    components_df = simhash.find_near_duplicates(read_documents(spark, folder))
    return components_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's Merkle root and tree, to store and compare with a later crawl."""
    return merkle.fingerprint_documents(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into token sequences, each with its length bucket, batch and slot."""
    return packing.pack_documents(read_documents(spark, folder), read_tokenizer())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each document for benchmark contamination, with the matched items and positions."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.flag_contamination(read_documents(spark, folder), benchmark)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts per base kind and the spans of all its secrets.

    ``spans`` lists them as kind:start:end. ``base_sha256`` hashes that list for the base kinds
    only, so scans stay comparable when rules are added. Secret values are never returned.
    """

    def filter_by_kind(kinds: Sequence[str]) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        span_strings = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, along with the replaced spans."""
    return pseudonyms.pseudonymise_documents(
        read_documents(spark, folder), get_pseudonym_key(spark)
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` of training for evaluation."""
    docs = read_documents(spark, folder)
    is_held_out = _in_fold(1, of=3)
    model = language_id.fit_centroids(docs.filter(~is_held_out))
    predictions_df = language_id.identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability. A seventh are ``held_out`` of training."""
    docs = read_documents(spark, folder)
    is_held_out = _in_fold(2, of=7)
    model = lm_scoring.train_language_model(docs.filter(~is_held_out))
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for removing duplicate substrings of 100 bytes or more.

    These are the number of bytes and spans removed, and a SHA-256 of the remaining bytes.
    """
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return repeats.remove_duplicate_substrings(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        F.aggregate(span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``of`` is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
