"""URL intake: repository keys, first-wins deduplication, skipping finished work,
and the audit and quarantine views around them.

The repository key is the last non-empty path segment of a URL, so different
hosts or owners with the same repository name share a key and only the first
listed URL is measured. Per-key work uses grouped aggregates, which combine on
the map side, rather than windows, so a key holding a large share of all rows
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcegauge.functions import text
from sourcegauge.operators.common import top_k


def repo_keys(urls: DataFrame) -> DataFrame:
    """Adds ``repo_key`` to rows with ``repository_url``; no row is dropped."""
    return urls.withColumn("repo_key", text.repo_key(F.col("repository_url")))


def dedup_urls(listed: DataFrame) -> DataFrame:
    """First URL (smallest ``seq``) of every non-empty repository key."""
    keyed = repo_keys(listed).where(F.col("repo_key") != F.lit(""))
    first = F.min(F.struct("seq", "repository_url"))
    return keyed.groupBy("repo_key").agg(first.alias("w")).select(
        "repo_key", F.col("w.repository_url").alias("repository_url"), F.col("w.seq").alias("seq")
    )


def stored_keys(stored: DataFrame) -> DataFrame:
    """Distinct non-empty repository keys of stored result rows (``repository_url``)."""
    return repo_keys(stored.select("repository_url")).where(F.col("repo_key") != F.lit("")).select("repo_key").distinct()


def unseen_repos(deduped: DataFrame, done_keys: DataFrame) -> DataFrame:
    """Deduplicated URLs whose key has no stored result."""
    return deduped.join(done_keys, "repo_key", "left_anti")


def key_collisions(listed: DataFrame) -> DataFrame:
    """Keys claimed by two or more distinct URL strings, with the winner and the rest."""
    keyed = repo_keys(listed).where(F.col("repo_key") != F.lit(""))
    per_url = keyed.groupBy("repo_key", "repository_url").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")
    )
    per_key = per_url.groupBy("repo_key").agg(
        F.min(F.struct("first_seq", "repository_url")).alias("w"),
        F.count(F.lit(1)).alias("n_urls"),
        F.sum("n").alias("n_rows"),
        F.array_sort(F.collect_list("repository_url")).alias("urls"),
    )
    return per_key.where(F.col("n_urls") >= 2).select(
        "repo_key",
        F.col("w.repository_url").alias("winner_url"),
        "n_urls",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.filter("urls", lambda u: u != F.col("w.repository_url")).alias("other_urls"),
    )


def skipped_url_audit(listed: DataFrame, done_keys: DataFrame) -> DataFrame:
    """Outcome of every accepted list row: ``empty_key``, ``done``, ``new`` or ``duplicate``."""
    keyed = repo_keys(listed)
    winners = (
        keyed.where(F.col("repo_key") != F.lit(""))
        .groupBy("repo_key")
        .agg(F.min("seq").alias("winner_seq"))
    )
    done = done_keys.select("repo_key").withColumn("is_done", F.lit(True))
    joined = keyed.join(winners, "repo_key", "left").join(done, "repo_key", "left")
    outcome = (
        F.when(F.col("repo_key") == F.lit(""), F.lit("empty_key"))
        .when(F.col("is_done").isNotNull(), F.lit("done"))
        .when(F.col("seq") == F.col("winner_seq"), F.lit("new"))
        .otherwise(F.lit("duplicate"))
    )
    return joined.select("seq", "repository_url", "repo_key", outcome.alias("outcome"), "winner_seq")


def sample_url_list(deduped: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Reproducible Bernoulli sample: a row is kept when a seeded 64-bit hash of its
    key, scaled to [0, 1), falls below ``fraction``. Independent of partitioning,
    position and order; the same seed always draws the same rows."""
    h = F.xxhash64(F.lit(int(seed)).cast("long"), F.col("repo_key"))
    u = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(float(2**63))
    return deduped.where(u < F.lit(float(fraction)))


def top_requested_keys(stream_urls: DataFrame, k: int = 50) -> DataFrame:
    """Keys with the most queue requests (distinct records), ties by key."""
    keyed = repo_keys(stream_urls).where(F.col("repo_key") != F.lit(""))
    per_url = keyed.groupBy("repo_key", "repository_url").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_url.groupBy("repo_key").agg(
        F.sum("n").cast("long").alias("n_requests"), F.count(F.lit(1)).alias("n_urls")
    )
    ranked = top_k(per_key, k, [F.col("n_requests").desc(), F.col("repo_key").asc()])
    return ranked.select("rank", "repo_key", "n_requests", "n_urls")


def queue_rejects(decoded: DataFrame) -> DataFrame:
    """Queue records that cannot yield a repository, in the quarantine layout.

    ``decoded`` has ``repository_url, partition, offset`` (null URL for a
    tombstone); works on batch and streaming frames.
    """
    key = text.repo_key(F.col("repository_url"))
    reason = F.when(F.col("repository_url").isNull(), F.lit("null_value")).when(
        (F.col("repository_url") == F.lit("")) | (key == F.lit("")), F.lit("empty_key")
    )
    return decoded.select(
        F.lit("stream").alias("source"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("position"),
        F.col("repository_url").alias("raw"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def list_rejects(parsed_list: DataFrame) -> DataFrame:
    """List lines that cannot yield a repository: the header and empty-key lines."""
    key = text.repo_key(F.col("field"))
    reason = F.when(F.col("is_header"), F.lit("header")).when(
        (F.col("field") == F.lit("")) | (key == F.lit("")), F.lit("empty_key")
    )
    return parsed_list.select(
        F.lit("list").alias("source"),
        F.lit(None).cast("int").alias("partition"),
        F.col("line_no").cast("long").alias("position"),
        F.col("line").alias("raw"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def url_quarantine(queue_decoded: DataFrame, parsed_list: DataFrame) -> DataFrame:
    """Every intake record that cannot yield a repository, with the first reason that applies."""
    return queue_rejects(queue_decoded).unionByName(list_rejects(parsed_list))
