"""Filter URLs by explicit host and path rules, then by association rules mined from labels.

FP-growth finds URL token itemsets that frequently co-occur with a bad label. Rules with enough
support and confidence go into an inverted index keyed by their rarest token, so each URL is
checked only against candidate rules. No Python code runs on the executors.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.llm.frames import salted_lookup_join, materialise
from panewise.operators.joins import lookup_join

# Sentinel item for a bad label. Every URL token contains a colon, so none can collide with it.
_BAD_LABEL = "bad"
_RULE_SCHEMA = (
    "body array<string>, index_token string, support double, confidence double"
)


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Classify each ``url`` in ``pages``; ``mined_rules`` comes from ``mine_block_rules``.

    Returns ``page_id``, ``host``, ``path``, the longest matching site ``rule`` (ties go to the
    earlier one), the ``verdict``, and the highest-confidence matching ``mined_rule`` with its
    ``confidence``. Site rules take precedence; otherwise a URL is blocked if a mined rule matches
    and allowed if none does. A URL that is null or has no ``://`` has an empty host and path and
    no tokens. Null and duplicate ids pass through, and other columns are ignored.
    """
    urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    priority = F.struct("confidence", (-F.size("body")).alias("brevity"), "body")
    tokenized = (
        urls.select("url").distinct().withColumn("tokens", url_tokens(F.col("url")))
    )
    best_matches = (
        _matches(tokenized, mined_rules)
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
    )
    url_parts = {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    joined = salted_lookup_join(urls, best_matches, "url").withColumns(url_parts)
    site_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(reversed(site_rules), key=lambda rule: len(str(rule))):
        outcome = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        site_match = F.when(rule.fits(F.col("host"), F.col("path")), outcome).otherwise(
            site_match
        )
    mined_verdict = F.when(F.isnull("best"), "allow").otherwise("block")
    return joined.withColumn("fitting", site_match).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce("fitting.verdict", mined_verdict).alias("verdict"),
        F.array_join("best.body", " ").alias("mined_rule"),
        "best.confidence",
    )


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.0005,
    min_confidence: float = 0.8,
    min_count: int = 5,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine rules "a URL with all tokens in ``body`` is bad" from ``url`` and ``bad`` columns.

    A rule must hold for at least a ``min_support`` fraction of the labelled rows and at least
    ``min_count`` rows, with a confidence of at least ``min_confidence``. Rows with a null label
    are ignored, and the result is empty if there are no labelled rows.

    A frequent URL with n tokens has 2^n frequent itemsets, so FP-growth receives only the
    ``basket_tokens`` most predictive tokens of each URL. For longer URLs, all rules without a
    redundant token are then generated level by level. ``basket_tokens`` therefore never changes a
    verdict: any omitted rule is a superset of a returned one. Counts always use all tokens of all
    labelled rows.
    """
    examples = materialise(
        labelled.select("url", "bad").dropna(subset="bad"), "labelled-urls"
    )
    total = examples.count()
    min_bad_count = max(min_count, min_support * total, 1)
    if min_bad_count > total:
        return labelled.sparkSession.range(0).select(
            F.inline(F.array().cast(f"array<struct<{_RULE_SCHEMA}>>"))
        )
    tokens = examples.select("bad", F.explode(url_tokens(F.col("url"))).alias("token"))
    tokens = tokens.groupBy("token").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("n_bad")
    )
    tokens = materialise(tokens.filter(F.col("n_bad") >= min_bad_count), "url-tokens")
    baskets = _build_baskets(examples, tokens)
    label = F.array_compact(F.array(F.when(F.col("bad"), _BAD_LABEL)))
    items = F.concat(F.slice("tokens", 1, basket_tokens), label)
    fp_growth = FPGrowth(
        minSupport=(min_bad_count - 1e-6) / total, minConfidence=min_confidence
    )
    association_rules = fp_growth.fit(
        baskets.select(items.alias("items"))
    ).associationRules
    block_rules = association_rules.filter(F.col("consequent")[0] == _BAD_LABEL)

    stats = _Evidence.of(baskets, tokens)
    is_frequent = F.col("n_bad") >= min_bad_count
    is_confident = F.col("n_bad") / F.col("n") >= min_confidence
    candidate_counts = [
        stats.count(block_rules.select(F.sort_array("antecedent").alias("body"))),
        *_grow_antecedents(stats, basket_tokens, is_frequent, is_confident),
    ]
    rules = (
        reduce(DataFrame.unionByName, candidate_counts).filter(is_confident).distinct()
    )
    return rules.select(
        "body",
        "index_token",
        (F.col("n_bad") / total).alias("support"),
        (F.col("n_bad") / F.col("n")).alias("confidence"),
    )


def url_host(url: Column) -> Column:
    """Extract the host: from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path: from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct words and numbers, prefixed with ``host:``, ``path:`` or ``query:``."""

    def tokenize(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    return F.array_distinct(
        F.concat(tokenize("host:", 1), tokenize("path:", 2), tokenize("query:", 3))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)([^#]*)", group
    )


def _build_baskets(examples: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return ``bad`` and the URL's frequent ``tokens`` per labelled row, most predictive first."""
    urls = examples.select("url").distinct().withColumn("url_key", F.xxhash64("url"))
    exploded = urls.select(
        "url_key", F.explode(url_tokens(F.col("url"))).alias("token")
    )
    frequent = lookup_join(exploded, tokens, "token").dropna(subset="n")
    ranked = F.sort_array(
        F.collect_set(F.struct(-F.col("n_bad") / F.col("n"), "token"))
    )
    tokens_by_url = frequent.groupBy("url_key").agg(ranked["token"].alias("tokens"))
    joined = salted_lookup_join(
        examples.select(F.xxhash64("url").alias("url_key"), "bad"),
        tokens_by_url,
        "url_key",
    )
    return materialise(
        joined.select("bad", F.coalesce("tokens", F.array()).alias("tokens")), "baskets"
    )


@dataclass(frozen=True)
class _Evidence:
    """Distinct baskets and frequent tokens, each with row counts ``n`` and ``n_bad``."""

    baskets: DataFrame
    tokens: DataFrame

    @classmethod
    def of(cls, baskets: DataFrame, tokens: DataFrame) -> "_Evidence":
        """Aggregate duplicate baskets so that a hot URL is matched only once."""
        basket_counts = baskets.groupBy("tokens").agg(
            F.count("*").alias("n"), F.count_if("bad").alias("n_bad")
        )
        good_rows_hash = F.when(
            F.col("n") > F.col("n_bad"), F.xxhash64("tokens")
        ).otherwise(0)
        return cls(
            materialise(
                basket_counts.withColumn("good_rows", good_rows_hash),
                "distinct-baskets",
            ),
            tokens,
        )

    def count(self, antecedents: DataFrame) -> DataFrame:
        """Add ``index_token``, ``n``, ``n_bad`` and the ``good_rows`` hash to each ``body``."""
        exploded = lookup_join(
            antecedents.withColumn("token", F.explode("body")), self.tokens, "token"
        )
        rarest_token = F.min(F.struct("n", "token"))["token"].alias("index_token")
        indexed = exploded.groupBy(*antecedents.columns).agg(rarest_token)
        sums = [F.sum(name).alias(name) for name in ("n", "n_bad")]
        matched = _matches(self.baskets, indexed).groupBy(*indexed.columns)
        return matched.agg(*sums, F.bit_xor("good_rows").alias("good_rows"))


def _grow_antecedents(
    stats: _Evidence, basket_tokens: int, is_frequent: Column, is_confident: Column
) -> Iterator[DataFrame]:
    """Yield frequent antecedents and counts, level by level, from the truncated bad baskets.

    These are the baskets that FP-growth did not see in full. An antecedent is extended only while
    it is below the confidence threshold, and only if each of its tokens excludes a good row. Any
    other token is redundant: dropping it cannot lower support or confidence.
    """
    long_baskets = stats.baskets.filter(
        (F.size("tokens") > basket_tokens) & (F.col("n_bad") > 0)
    )
    if long_baskets.isEmpty():
        return
    singletons = long_baskets.select(F.explode("tokens").alias("token")).distinct()
    level = materialise(
        stats.count(singletons.select(F.array("token").alias("body"))), "bodies"
    )
    yield level

    frontier = level.filter(~is_confident)
    extensions = F.collect_list(
        F.struct(F.col("index_token").alias("token"), "good_rows")
    )
    long_baskets = _matches(
        long_baskets.select(F.xxhash64("tokens").alias("basket"), "tokens"), frontier
    )
    long_baskets = materialise(
        long_baskets.groupBy("basket").agg(extensions.alias("options")), "long-baskets"
    )
    long_baskets = long_baskets.withColumn("tokens", F.col("options.token"))

    def is_valid_extension(extension: Column) -> Column:
        return (extension["good_rows"] != F.col("good_rows")) & (
            extension["token"] > F.array_max("body")
        )

    while not frontier.isEmpty():
        next_token = F.explode(F.filter("options", is_valid_extension)["token"]).alias(
            "token"
        )
        candidates = (
            _matches(long_baskets, frontier).select("body", next_token).distinct()
        )
        candidates = candidates.select(
            F.array_append("body", F.col("token")).alias("body")
        )
        counts = stats.count(_prune_candidates(candidates, frontier))
        has_redundant_token = F.array_contains("parts_good_rows", F.col("good_rows"))
        level = materialise(
            counts.filter(is_frequent & ~has_redundant_token).drop("parts_good_rows"),
            "bodies",
        )
        yield level
        frontier = level.filter(~is_confident)


def _prune_candidates(candidates: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep size-k candidates whose size k-1 subsets are all in ``frontier`` (Apriori pruning).

    The subsets' ``good_rows`` hashes are collected in ``parts_good_rows``.
    """
    subsets = F.transform("body", lambda token: F.array_remove("body", token))
    subset_hashes = frontier.select(F.col("body").alias("part"), "good_rows")
    matched = candidates.withColumn("part", F.explode(subsets)).join(
        subset_hashes, "part"
    )
    matched = matched.groupBy("body").agg(
        F.collect_list("good_rows").alias("parts_good_rows")
    )
    return matched.filter(F.size("parts_good_rows") == F.size("body"))


def _matches(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``body`` is a subset of the row's ``tokens``."""
    postings = F.collect_list(F.struct(*rules.columns)).alias("postings")
    index = materialise(
        rules.groupBy(F.col("index_token").alias("token")).agg(postings), "rule-index"
    )
    hits = lookup_join(df.withColumn("token", F.explode("tokens")), index, "token")

    def is_present(token: Column) -> Column:
        return (token == F.col("token")) | F.array_contains("tokens", token)

    matching_rules = F.filter(
        "postings", lambda rule: F.forall(rule["body"], is_present)
    )
    return hits.filter(F.isnotnull("postings")).select(
        *df.columns, F.inline(matching_rules)
    )
