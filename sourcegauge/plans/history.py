"""Records of every fetch, with each distinct file content measured once.

Repositories change little from fetch to fetch, and forks share most of their files. So
lines are split and classed per content, not per file, and kept in a store that later
runs add to. A fetch's record is made from the lines of its files' contents.

A store has one folder per run with its ``fetches``, the ``files`` of those (path and
content hash), the ``lines`` of contents no earlier run had, and the ``history`` made
from them. A run that is started again goes on with the first of these it had not finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sourcegauge.operators import lines as L
from sourcegauge.operators import metrics as M
from sourcegauge.plans.outputs import write_once
from sourcegauge.sinks.results import existing_folders

LINE_COLUMNS = ["line_no", "line", "line_class", "counted", "token"]
FIGURES = [
    "numberOfLines", "libraries", "nestingFactor", "codeDuplication", "averageParameters", "averageVariables", "malformed_import_lines",
]


def stored(spark: SparkSession, store: str, table: str, but: str | None = None) -> DataFrame | None:
    """``table`` of all runs in ``store`` except ``but``; None if there is none."""
    folders = existing_folders(spark, f"{store.rstrip('/')}/run=*/{table}/_SUCCESS")
    folders = [folder for folder in folders if but is None or f"/run={but}/" not in folder]
    return spark.read.parquet(*folders) if folders else None


def python_contents(repo_files: DataFrame) -> DataFrame:
    """``repository_url, fetch_id, fetched_at, path, content, h`` of the Python files of all fetches.

    ``h`` is the SHA-256 of the content; null content is empty.
    """
    files = repo_files.where(F.lower("path").endswith(".py")).withColumn("content", F.coalesce("content", F.lit(b"")))
    return files.select("repository_url", "fetch_id", "fetched_at", "path", "content", F.sha2("content", 256).alias("h"))


def content_lines(contents: DataFrame) -> DataFrame:
    """``h`` and the line table's columns for every distinct content."""
    once = contents.select(F.col("h").alias("repository_url"), F.lit("").alias("path"), "content")
    # Partitioned as the line table's windows need it.
    lines = L.line_features(L.split_source_lines(once.repartition(*L.FILE_KEYS).dropDuplicates(L.FILE_KEYS)))
    return lines.select(F.col("repository_url").alias("h"), *LINE_COLUMNS)


def take_in(spark: SparkSession, repo_files: DataFrame, store: str, run: str) -> tuple[DataFrame, DataFrame]:
    """The fetches that ``store`` did not have and their Python files, stored with the lines of new contents."""
    own = f"{store.rstrip('/')}/run={run}"
    fetched = repo_files.where("path is not null")

    def new_fetches() -> DataFrame:
        fetches = fetched.select("repository_url", "fetch_id", "fetched_at").distinct()
        known = stored(spark, store, "fetches", but=run)
        return fetches if known is None else fetches.join(known, ["repository_url", "fetch_id"], "left_anti")

    def new_lines() -> DataFrame:
        contents = python_contents(fetched).join(fetches, ["repository_url", "fetch_id"], "left_semi").select("h", "content")
        known = stored(spark, store, "files", but=run)
        return content_lines(contents if known is None else contents.join(known, "h", "left_anti"))

    fetches = write_once(spark, f"{own}/fetches", new_fetches)
    narrow = python_contents(fetched).drop("content").join(fetches, ["repository_url", "fetch_id"], "left_semi").distinct()
    # The lines come first: contents of stored files count as measured.
    write_once(spark, f"{own}/lines", new_lines)
    return fetches, write_once(spark, f"{own}/files", lambda: narrow)


def changes(fetches: DataFrame, files: DataFrame, new: DataFrame) -> DataFrame:
    """``fetch_id, n_added, n_removed, n_modified`` of ``new`` fetches against the one before of their repository."""
    order = Window.partitionBy("repository_url").orderBy("fetched_at", "fetch_id")
    pairs = fetches.select("repository_url", "fetch_id", F.lag("fetch_id").over(order).alias("earlier"))
    pairs = pairs.join(new.select("fetch_id"), "fetch_id", "left_semi")
    sides = pairs.select("repository_url", F.col("fetch_id").alias("at"), F.explode(F.create_map(F.lit("now"), "fetch_id", F.lit("before"), "earlier")).alias("side", "fetch_id"))
    held = files.select("repository_url", "fetch_id", "path", "h").join(sides, ["repository_url", "fetch_id"])
    per_path = held.groupBy("at", "path").agg(*(F.max(F.when(F.col("side") == s, F.col("h"))).alias(s) for s in ("now", "before")))
    return per_path.groupBy(F.col("at").alias("fetch_id")).agg(
        F.count_if(F.col("before").isNull()).alias("n_added"),
        F.count_if(F.col("now").isNull()).alias("n_removed"),
        F.count_if(F.col("now") != F.col("before")).alias("n_modified"),
    )


def repo_history(spark: SparkSession, repo_files: DataFrame, store: str, run: str) -> DataFrame:
    """One record per repository and fetch, of all runs: its figures and what changed since the fetch before.

    Only fetches that no earlier run of ``store`` took in are measured, and of their
    files only contents that it never held. Runs take in fetches in the order of their
    time. Failed fetches have no record.
    """
    fetches, files = take_in(spark, repo_files, store, run)

    def measured() -> DataFrame:
        # A fetch takes the place of a repository in the line table.
        key = F.col("fetch_id").cast("string").alias("repository_url")
        features = files.select(key, "path", "h").join(stored(spark, store, "lines"), "h").drop("h")
        report = M.repo_report(M.repo_measures(features, fetches.select(key, F.lit(None).cast("string").alias("fetch_error"))))
        figures = report.select(F.col("repository_url").cast("long").alias("fetch_id"), *FIGURES)
        changed = changes(stored(spark, store, "fetches"), stored(spark, store, "files"), fetches)
        counts = ["n_added", "n_removed", "n_modified"]
        rows = fetches.join(figures, "fetch_id").join(changed, "fetch_id", "left").fillna(0, counts)
        return rows.select("repository_url", "fetch_id", "fetched_at", *counts, *FIGURES)

    write_once(spark, f"{store.rstrip('/')}/run={run}/history", measured)
    return stored(spark, store, "history")


def library_trends(spark: SparkSession, repo_files: DataFrame, store: str, run: str) -> DataFrame:
    """``week_start, token, n_repos, n_fetched``: repositories using each import token per week of fetching.

    Weeks start on Monday, 00:00 UTC. Tokens are read from the store's content lines.
    """
    take_in(spark, repo_files, store, run)
    day = F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int")
    week = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7))).alias("week_start")
    active = stored(spark, store, "fetches").select(week, "repository_url").distinct().groupBy("week_start").agg(F.count("*").alias("n_fetched"))
    tokens = stored(spark, store, "lines").where("token is not null").select("h", "token").distinct()
    held = stored(spark, store, "files").select(week, "repository_url", "h").distinct()
    used = held.join(tokens, "h").select("week_start", "token", "repository_url").distinct()
    counts = used.groupBy("week_start", "token").agg(F.count("*").alias("n_repos"))
    return counts.join(active, "week_start").select("week_start", "token", "n_repos", "n_fetched")
