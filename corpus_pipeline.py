"""Pipeline from raw documents to training batches, built on the ``panewise.llm`` operators.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input
tables. All stages but the last preserve the input columns, and empty input produces empty output.
Each stage's output is materialised as Parquet before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession

from panewise.llm import (
    decontamination,
    language_id,
    packing,
    pseudonyms,
    queries,
    simhash,
)
from panewise.llm.command import run_command
from panewise.llm.frames import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is far from every language centroid.

    Unlabelled rows are classified like any other, and duplicate rows are all kept or all dropped.
    If no row is labelled, the distance check is skipped and every text with a letter is kept.
    """
    prediction = language_id.fit_centroids(docs).verdict(docs["text"])
    return docs.filter(~prediction["rejected"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id (nulls last) in each cluster.

    Texts that are null or have no words form a single cluster. Exact duplicates share a cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII. Text length is preserved, so ``n_chars`` stays valid; nulls stay null."""
    pseudonymised = pseudonyms.pseudonymise(
        docs["text"], queries.get_pseudonym_key(spark)
    )
    return docs.withColumn("text", pseudonymised["text"])


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack the sequences into batches. A null text yields one EOS token."""
    return packing.pack_documents(docs, queries.read_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run_command([run], __doc__)
