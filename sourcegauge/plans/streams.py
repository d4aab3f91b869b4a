"""Streaming jobs over a tables folder, run to the end of the available input.

The queue table ``url_messages`` is read as a file stream; each job checkpoints into a fresh run folder, processes everything
available, stops, and returns its final result read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sourcegauge.plans.corpus import Corpus
from sourcegauge.session import new_run_folder
from sourcegauge.sources.intake import queue_table_stream
from sourcegauge.sources.tables import table_path
from sourcegauge.streaming import queue as Q


def _queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue_table_stream(spark, table_path(tables_dir, "url_messages"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dedup_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_dedup_urls")
    _run(Q.stream_dedup_urls(_queue(spark, tables_dir), f"{run}/out", f"{run}/checkpoint", available_now=True))
    return spark.read.parquet(f"{run}/out")


def stream_url_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_url_quarantine")
    _run(Q.stream_url_quarantine(_queue(spark, tables_dir), f"{run}/out", f"{run}/checkpoint", available_now=True))
    return spark.read.parquet(f"{run}/out")


def stream_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_request_counts")
    _run(Q.stream_request_counts(_queue(spark, tables_dir), f"{run}/out", f"{run}/checkpoint", available_now=True))
    return Q.latest_request_counts(spark, f"{run}/out")


def stream_first_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_first_urls")
    _run(Q.stream_first_urls(_queue(spark, tables_dir), f"{run}/out", f"{run}/checkpoint", available_now=True))
    return Q.latest_first_urls(spark, f"{run}/out")


def ingest_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "ingest_rate_by_hour")
    _run(Q.stream_ingest_rate(_queue(spark, tables_dir), f"{run}/out", f"{run}/checkpoint", available_now=True))
    emitted = spark.read.parquet(f"{run}/out")
    return Q.close_open_windows(emitted, Corpus(spark, tables_dir).url_messages)


def stream_repo_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_repo_reports")
    c = Corpus(spark, tables_dir)
    # Measure the fetched snapshots once into a per-repository table.
    c.report.write.parquet(f"{run}/reports")
    query = Q.stream_repo_reports(
        spark,
        _queue(spark, tables_dir),
        spark.read.parquet(f"{run}/reports"),
        c.done_keys,
        f"{run}/results",
        f"{run}/quarantine",
        f"{run}/checkpoint",
        available_now=True,
    )
    _run(query)
    return Q.read_stream_reports(spark, f"{run}/results")


def run_measured_repos(spark: SparkSession, tables_dir: str, **fetch_options) -> DataFrame:
    """Fetch and measure the repositories of the queue as their URLs arrive; all records of the run."""
    run = new_run_folder(spark, "stream_measured_repos")
    folders = [f"{run}/{name}" for name in ("files", "results", "quarantine", "checkpoint")]
    done = Corpus(spark, tables_dir).done_keys
    _run(Q.stream_measured_repos(spark, _queue(spark, tables_dir), done, *folders, available_now=True, **fetch_options))
    return Q.read_stream_reports(spark, f"{run}/results")
