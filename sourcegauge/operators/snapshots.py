"""Fetched snapshots: pick each repository's current fetch and describe it.

``repo_files`` holds one row per file of one fetch; a repository can be fetched
several times and a retried write repeats every row of a fetch. All metrics read
exactly one snapshot per repository, the rows of its newest fetch, each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcegauge.functions import text
from sourcegauge.session import materialise

FILE_KEYS = ["repository_url", "path"]

# Rows of fetched files that one task gets. Their lines are sorted and grouped in its memory.
FILES_PER_TASK = 2000

# Up to so many ids of current fetches are sent to every task, some 40 MB there.
BROADCAST_FETCHES = 1_000_000


def current_fetch_ids(repo_files: DataFrame) -> DataFrame:
    """``fetch_id`` of each repository's newest fetch: latest ``fetched_at``, then larger id.

    A per-repository max over three narrow columns, partially aggregated before
    its shuffle; the result has one row per repository.
    """
    newest = F.max(F.struct("fetched_at", "fetch_id"))
    return repo_files.groupBy("repository_url").agg(newest.alias("m")).select(F.col("m.fetch_id").alias("fetch_id"))


def file_tasks(repo_files: DataFrame) -> int:
    """Number of tasks for work on fetched files or their lines, each with a share that
    stays the same in a larger corpus."""
    return max(repo_files.sparkSession.sparkContext.defaultParallelism, repo_files.count() // FILES_PER_TASK)


def latest_snapshot_files(repo_files: DataFrame, tasks: int | None = None) -> DataFrame:
    """Rows of each repository's current fetch, each distinct row once.

    Rows sharing ``(fetch_id, path)`` are copies, so duplicates are removed by
    that key. The result is hash-partitioned by ``(repository_url, path)``:
    per-line windows and per-file aggregates downstream reuse this one shuffle,
    and a repository with very many files spreads over all partitions. Their number
    is ``tasks``, by default ``file_tasks`` of the rows.

    The ids of the current fetches are stored first. Their number is known then, and
    unless they are very many, contents are not moved to be matched with them.
    """
    current = materialise(current_fetch_ids(repo_files), "current-fetches")
    if current.count() <= BROADCAST_FETCHES:
        current = F.broadcast(current)
    rows = repo_files.join(current, "fetch_id", "left_semi")
    return rows.repartition(tasks or file_tasks(repo_files), *FILE_KEYS).dropDuplicates(["repository_url", "fetch_id", "path"])


def python_files(snapshot: DataFrame, suffix: str = ".py") -> DataFrame:
    """Files whose lower-cased path ends with ``suffix``; error rows are dropped."""
    return snapshot.where(F.lower(F.col("path")).endswith(suffix.lower()))


def repositories(snapshot: DataFrame) -> DataFrame:
    """One row per repository of the snapshot with its fetch error, if any.

    An error on a row with a path concerns that file alone.
    """
    return snapshot.groupBy("repository_url").agg(
        F.max(F.when(F.col("path").isNull(), F.col("fetch_error"))).alias("fetch_error"),
        F.max("fetch_id").alias("fetch_id"),
        F.max("fetched_at").alias("fetched_at"),
    )


def fetch_failures(repo_files: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Repositories whose current fetch failed, and whether an older fetch of the
    same URL ever produced a file."""
    failed = snapshot.where(F.col("path").isNull() & F.col("fetch_error").isNotNull()).select(
        "repository_url", "fetch_id", "fetched_at", "fetch_error"
    )
    ok_fetches = (
        repo_files.where(F.col("path").isNotNull())
        .select("repository_url", "fetch_id")
        .distinct()
    )
    earlier = (
        failed.alias("f")
        .join(ok_fetches.alias("o"), F.col("f.repository_url") == F.col("o.repository_url"), "inner")
        .where(F.col("o.fetch_id") != F.col("f.fetch_id"))
        .select(F.col("f.repository_url").alias("repository_url"))
        .distinct()
        .withColumn("earlier_ok", F.lit(True))
    )
    return (
        failed.join(earlier, "repository_url", "left")
        .select(
            "repository_url",
            "fetch_id",
            "fetched_at",
            "fetch_error",
            F.coalesce(F.col("earlier_ok"), F.lit(False)).alias("earlier_ok"),
        )
        .dropDuplicates(["repository_url"])
    )


def repo_inventory(repo_files: DataFrame, snapshot: DataFrame, suffix: str = ".py") -> DataFrame:
    """File counts and sizes of each repository's current snapshot, plus its number of fetches."""
    size = F.coalesce(F.length("content"), F.lit(0)).cast("long")
    is_py = F.lower(F.col("path")).endswith(suffix) & F.col("path").isNotNull()
    per_repo = snapshot.groupBy("repository_url").agg(
        F.max("fetch_id").alias("fetch_id"),
        F.max("fetched_at").alias("fetched_at"),
        F.count("path").alias("n_files"),
        F.coalesce(F.sum(F.when(F.col("path").isNotNull(), size)), F.lit(0)).cast("long").alias("total_bytes"),
        F.count_if(is_py).alias("n_python_files"),
        F.coalesce(F.sum(F.when(is_py, size)), F.lit(0)).cast("long").alias("python_bytes"),
        F.count_if(is_py & (F.length("content") == 0)).alias("n_empty_python_files"),
    )
    fetches = repo_files.groupBy("repository_url").agg(F.count_distinct("fetch_id").alias("n_fetches"))
    return per_repo.join(fetches, "repository_url", "left").select(
        "repository_url",
        "fetch_id",
        "fetched_at",
        "n_files",
        "total_bytes",
        "n_python_files",
        "python_bytes",
        "n_empty_python_files",
        F.coalesce("n_fetches", F.lit(0)).cast("long").alias("n_fetches"),
    )


def file_extension_counts(snapshot: DataFrame) -> DataFrame:
    """Files of all current snapshots counted by lower-cased extension."""
    files = snapshot.where(F.col("path").isNotNull())
    return (
        files.groupBy(text.file_extension("path").alias("extension"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_distinct("repository_url").alias("n_repos"),
            F.coalesce(F.sum(F.length("content")), F.lit(0)).cast("long").alias("total_bytes"),
        )
    )


def changed_repos(repo_files: DataFrame, suffix: str = ".py") -> DataFrame:
    """Repositories whose newest fetch changed their Python files against the fetch before.

    Fetches are ranked per repository on the small fetch table (one row per
    fetch); the Python files of the two newest fetches are read once, hashed
    (SHA-256), and folded per (repository, path) into "in new", "in old" and
    the two hashes, so no join of file rows is needed.
    """
    fetches = repo_files.select("repository_url", "fetch_id", "fetched_at").distinct()
    ranked = fetches.withColumn(
        "r",
        F.row_number().over(
            Window.partitionBy("repository_url").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
        ),
    ).where(F.col("r") <= 2)
    pairs = (
        ranked.groupBy("repository_url")
        .agg(
            F.max(F.when(F.col("r") == 1, F.col("fetch_id"))).alias("new_fetch_id"),
            F.max(F.when(F.col("r") == 2, F.col("fetch_id"))).alias("old_fetch_id"),
        )
        .where(F.col("old_fetch_id").isNotNull())
    )
    compared = pairs.select(F.col("new_fetch_id").alias("fetch_id"), F.lit(1).alias("r")).unionByName(
            pairs.select(F.col("old_fetch_id").alias("fetch_id"), F.lit(2).alias("r"))
        )
    files = (
        repo_files.where(F.lower(F.col("path")).endswith(suffix))
        .join(compared, "fetch_id")
        .select("repository_url", "path", "r", F.sha2("content", 256).alias("h"))
    )
    per_path = files.groupBy("repository_url", "path").agg(
        F.max(F.col("r") == 1).alias("in_new"),
        F.max(F.col("r") == 2).alias("in_old"),
        F.max(F.when(F.col("r") == 1, F.col("h"))).alias("h_new"),
        F.max(F.when(F.col("r") == 2, F.col("h"))).alias("h_old"),
    )
    diff = per_path.groupBy("repository_url").agg(
        F.count_if(F.col("in_new") & ~F.col("in_old")).alias("n_added"),
        F.count_if(F.col("in_old") & ~F.col("in_new")).alias("n_removed"),
        F.count_if(F.col("in_new") & F.col("in_old") & (F.col("h_new") != F.col("h_old"))).alias("n_modified"),
    )
    return (
        pairs.join(diff, "repository_url", "left")
        .select(
            "repository_url",
            "new_fetch_id",
            "old_fetch_id",
            F.coalesce("n_added", F.lit(0)).cast("long").alias("n_added"),
            F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
            F.coalesce("n_modified", F.lit(0)).cast("long").alias("n_modified"),
        )
        .where((F.col("n_added") + F.col("n_removed") + F.col("n_modified")) > 0)
    )
