"""Corpus-wide views of imported libraries (import tokens).

Tokens compare exactly: ``sys`` and ``sys,`` are different tokens, and case
matters. Counts are built bottom-up with grouped aggregates, which combine on
the map side, so a very popular token costs one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcegauge.operators.common import pairs_within_groups, top_k
from sourcegauge.session import materialise

def token_rows(features: DataFrame) -> DataFrame:
    """``repository_url, path, token`` of every import line with a token."""
    return features.where(F.col("token").isNotNull()).select("repository_url", "path", "token")


def repo_tokens(features: DataFrame) -> DataFrame:
    """Distinct ``(repository_url, token)`` pairs."""
    return token_rows(features).select("repository_url", "token").distinct()


def library_usage(features: DataFrame) -> DataFrame:
    """Per token: repositories, files and import lines using it."""
    per_file = token_rows(features).groupBy("token", "repository_url", "path").agg(F.count(F.lit(1)).alias("n"))
    per_repo = per_file.groupBy("token", "repository_url").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_lines")
    )
    return per_repo.groupBy("token").agg(
        F.count(F.lit(1)).alias("n_repos"),
        F.sum("n_files").cast("long").alias("n_files"),
        F.sum("n_lines").cast("long").alias("n_lines"),
    )


def top_libraries(usage: DataFrame, k: int = 100) -> DataFrame:
    ranked = top_k(usage, k, [F.col("n_repos").desc(), F.col("token").asc()])
    return ranked.select("rank", "token", "n_repos", "n_files")


def token_pairs_in_repos(pairs_input: DataFrame) -> DataFrame:
    """``repository_url, lib_a, lib_b`` for every two distinct tokens of one
    repository, a large repository's pairs spread over a grid of join cells."""
    pairs = pairs_within_groups(pairs_input, "repository_url", "token")
    return pairs.select("repository_url", F.col("token_a").alias("lib_a"), F.col("token_b").alias("lib_b"))


def library_cooccurrence(features: DataFrame) -> DataFrame:
    """Per unordered pair of distinct tokens (``lib_a < lib_b``): repositories holding both."""
    # The distinct (repository, token) table is read twice (sizes and cells).
    pairs = token_pairs_in_repos(materialise(repo_tokens(features), "repo-tokens"))
    return pairs.groupBy("lib_a", "lib_b").agg(F.count(F.lit(1)).alias("n_repos"))


def frequent_library_sets(features: DataFrame, min_support: float = 0.2, max_items: int = 3) -> DataFrame:
    """Every set of 1 to ``max_items`` tokens held together by at least
    ``min_support`` of the repositories that import anything (level-wise Apriori).

    Only frequent tokens are extended, and a k-set is extended only by tokens
    that sort after its last item, so every candidate is generated once per
    repository; the number of frequent tokens is bounded by the average token
    count per repository divided by ``min_support``.
    """
    # The distinct (repository, token) pairs are read once per level; keep them.
    pairs = materialise(repo_tokens(features), "repo-tokens")
    n_total = pairs.select("repository_url").distinct().count()
    threshold = float(min_support) * float(n_total)
    if n_total == 0:
        empty = pairs.limit(0)
        return empty.select(F.array("token").alias("items"), F.lit(0).cast("long").alias("n_repos"), F.lit(0.0).alias("support"))

    token_counts = pairs.groupBy("token").agg(F.count(F.lit(1)).alias("n_repos"))
    frequent_tokens = token_counts.where(F.col("n_repos") >= F.lit(threshold)).select("token")
    kept = pairs.join(frequent_tokens, "token", "left_semi")

    level_rows = kept.select("repository_url", F.array("token").alias("items"))
    results = [token_counts.where(F.col("n_repos") >= F.lit(threshold)).select(F.array("token").alias("items"), "n_repos")]
    for size in range(2, max_items + 1):
        grown = (
            level_rows.join(kept, "repository_url")
            .where(F.col("token") > F.element_at("items", -1))
            .select("repository_url", F.concat("items", F.array("token")).alias("items"))
        )
        # Each level's frequent sets are written once: the size check, the
        # next level's filter and the result all read them.
        counts = materialise(
            grown.groupBy("items").agg(F.count(F.lit(1)).alias("n_repos")).where(F.col("n_repos") >= F.lit(threshold)),
            f"library-sets-{size}",
        )
        results.append(counts)
        if size < max_items:
            level_rows = materialise(
                grown.join(counts.select("items"), "items", "left_semi"), f"library-set-rows-{size}"
            )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(
        "items", F.col("n_repos").cast("long").alias("n_repos"), (F.col("n_repos") / F.lit(float(n_total))).alias("support")
    )
