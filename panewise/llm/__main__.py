"""Apply one corpus operator to a folder of stored tables."""

from panewise.llm import queries
from panewise.llm.command import run_command

QUERIES = (
    queries.url_verdicts,
    queries.simhash_components,
    queries.document_trees,
    queries.packed_sequences,
    queries.benchmark_leaks,
    queries.secret_findings,
    queries.pseudonymised_texts,
    queries.predicted_languages,
    queries.repeated_bytes,
    queries.language_model_scores,
)

if __name__ == "__main__":
    run_command(QUERIES, __doc__)
