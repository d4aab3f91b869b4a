"""Structured Streaming jobs over the URL queue.

Each builder takes a streaming frame of queue records (``kafka_url_stream`` or
``queue_records_stream``), a sink folder and a checkpoint folder, and starts a
query. Exactly-once output comes from Spark's file sink log or, for
``foreachBatch`` sinks, from writing each micro-batch to its own
``batch=<id>`` folder with overwrite, so a replayed batch rewrites the same
rows. Seen keys and running counts live in checkpointed state; nothing expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sourcegauge import schemas
from sourcegauge.functions import text
from sourcegauge.operators import intake as IN
from sourcegauge.sinks import results as R
from sourcegauge.sources.intake import decode_queue_records

LATENESS = "4 days"


def _start(df_writer, checkpoint: str, available_now: bool):
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer


def _keyed(records: DataFrame) -> DataFrame:
    decoded = decode_queue_records(records)
    return decoded.withColumn("repo_key", text.repo_key(F.col("repository_url")))


def _accepted(keyed: DataFrame):
    return F.col("repository_url").isNotNull() & (F.col("repo_key") != F.lit(""))


# --- deduplicated keys ------------------------------------------------------------------


def stream_dedup_urls(records: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Each non-empty repository key passes once, with one of its URLs."""
    keyed = _keyed(records)
    first = keyed.where(_accepted(keyed)).dropDuplicates(["repo_key"]).select("repo_key", "repository_url")
    return _start(first.writeStream.format("parquet").outputMode("append"), checkpoint, available_now).start(sink)


# --- quarantine ---------------------------------------------------------------------------


def stream_url_quarantine(records: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Rejected records (null value or empty key), each once even if redelivered."""
    rejects = IN.queue_rejects(decode_queue_records(records)).dropDuplicates(["partition", "position"])
    return _start(rejects.writeStream.format("parquet").outputMode("append"), checkpoint, available_now).start(sink)


# --- running request counts -------------------------------------------------------------------


def stream_request_counts(records: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running per-key request counts with first and last request time.

    Redeliveries are removed by (partition, offset) first. Each micro-batch's
    changed keys are written to ``batch=<id>``; the current count of a key is
    its row in the highest batch (see ``latest_request_counts``).
    """
    unique = records.dropDuplicates(["partition", "offset"])
    keyed = _keyed(unique)
    counts = keyed.where(_accepted(keyed)).groupBy("repo_key").agg(
        F.count(F.lit(1)).alias("n_requests"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(R.batch_folder(sink, batch_id))

    return _start(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, available_now).start()


def latest_request_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The current running counts: per key, the row of its latest micro-batch."""
    rows = spark.read.option("basePath", sink).parquet(f"{sink.rstrip('/')}/batch=*")
    latest = rows.groupBy("repo_key").agg(F.max_by(F.struct("n_requests", "first_at", "last_at"), F.col("batch")).alias("r"))
    return latest.select("repo_key", "r.n_requests", "r.first_at", "r.last_at")


def stream_first_urls(records: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """The earliest URL of every repository key, by time, partition and offset.

    A key's earliest record is its state, so one that comes late still takes its place and
    a redelivered one changes nothing. Keys whose URL changed are written to ``batch=<id>``;
    see ``latest_first_urls``.
    """
    keyed = _keyed(records)
    first = F.min(F.struct("timestamp", "partition", "offset", "repository_url")).alias("first")
    firsts = keyed.where(_accepted(keyed)).groupBy("repo_key").agg(first)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(R.batch_folder(sink, batch_id))

    return _start(firsts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, available_now).start()


def latest_first_urls(spark: SparkSession, sink: str) -> DataFrame:
    """The URL that claimed each key first, of all records so far."""
    rows = spark.read.option("basePath", sink).parquet(f"{sink.rstrip('/')}/batch=*")
    firsts = rows.groupBy("repo_key").agg(F.min("first").alias("first"))
    return firsts.select("repo_key", "first.repository_url", F.col("first.timestamp").alias("first_at"))


# --- hourly intake monitor ------------------------------------------------------------------


def hourly_intake(records: DataFrame) -> DataFrame:
    """Records, tombstones and distinct URL values per hour of producer time.

    Works on batch and streaming frames; on a stream the four-day watermark
    bounds both the redelivery state and the open windows.
    """
    watermarked = records.withWatermark("timestamp", LATENESS) if records.isStreaming else records
    unique = (
        watermarked.dropDuplicatesWithinWatermark(["partition", "offset"])
        if records.isStreaming
        else watermarked.dropDuplicates(["partition", "offset"])
    )
    # One row of state per hour and URL, then per hour, instead of a growing set of URLs.
    per_url = unique.groupBy(F.window("timestamp", "1 hour").alias("hour"), "value").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_url.groupBy(F.window("hour", "1 hour").alias("w")).agg(
        F.sum("n").alias("n_records"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.count("value").alias("n_urls"),
    )
    return per_hour.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_records", "n_null", "n_urls"
    )


def stream_ingest_rate(records: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Hourly intake rows, each appended once when the watermark closes its window."""
    rows = hourly_intake(records)
    return _start(rows.writeStream.format("parquet").outputMode("append"), checkpoint, available_now).start(sink)


def close_open_windows(emitted: DataFrame, records_batch: DataFrame) -> DataFrame:
    """At the end of a bounded input, the emitted windows plus the windows still
    held open by the watermark, computed from the same records in batch."""
    remaining = hourly_intake(records_batch).join(emitted.select("window_start"), "window_start", "left_anti")
    return emitted.unionByName(remaining)


# --- whole streaming report job ------------------------------------------------------------------


def _first_records(records: DataFrame) -> DataFrame:
    """The stream's first record of every repository key (``ok``) and each rejected record, once."""
    keyed = _keyed(records)
    ok = _accepted(keyed)
    dedup_key = F.when(ok, F.concat(F.lit("k:"), F.col("repo_key"))).otherwise(
        F.concat(F.lit("r:"), F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string"))
    )
    return keyed.withColumn("dedup_key", dedup_key).withColumn("ok", ok).dropDuplicates(["dedup_key"])


def _write_rejects(batch: DataFrame, quarantine: str, batch_id: int) -> None:
    rejects = IN.queue_rejects(batch.where(~F.col("ok")).select("repository_url", "partition", "offset"))
    rejects.write.mode("overwrite").parquet(R.batch_folder(quarantine, batch_id))


def stream_repo_reports(
    spark: SparkSession,
    records: DataFrame,
    reports: DataFrame,
    done_keys: DataFrame,
    results: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Emit each new repository key's record once as URL records arrive.

    ``reports`` is a stored table of report rows (``repo_report`` of the fetched
    snapshots, one row per repository URL); each micro-batch only joins its new
    URLs against it, so a batch costs a join with a per-repository table, not a
    pass over the files. A URL without a report gets the zero record.

    Keyed state holds every key seen (rejected records are keyed by their
    position, so redeliveries are dropped too). Each micro-batch writes its
    rejected records to ``quarantine/batch=<id>`` and the records of its new,
    not yet stored keys to ``results/batch=<id>`` as JSON Lines.
    """
    from sourcegauge.plans.batch import REPORT_COLUMNS, or_zero

    firsts = _first_records(records)
    done = done_keys.select("repo_key").distinct()

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_rejects(batch, quarantine, batch_id)
        new = batch.where(F.col("ok")).select("repo_key", "repository_url").join(done, "repo_key", "left_anti")
        # One join reads the batch once: a second reading could keep another URL per key.
        known = reports.select(*REPORT_COLUMNS, F.lit(True).alias("measured"))
        R.append_jsonl(or_zero(new.join(known, "repository_url", "left")), results, batch_id)

    return _start(firsts.writeStream.foreachBatch(process), checkpoint, available_now).start()


def stream_measured_repos(
    spark: SparkSession,
    records: DataFrame,
    done_keys: DataFrame,
    files: str,
    results: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = False,
    **fetch_options,
) -> StreamingQuery:
    """Fetch, measure and record each new repository key once, as its URL arrives.

    Every step of a micro-batch is stored under the batch's id: which URLs it fetches, in
    ``files/batch=<id>/urls``, their Python files beside it, and their records in
    ``results/batch=<id>``. So a batch that is replayed goes on where it stopped, and one
    that had finished fetches and writes nothing. A key whose fetch failed has its record
    too and is not tried again. ``fetch_options`` go to ``fetch_repos``.
    """
    from sourcegauge.plans.batch import append_records
    from sourcegauge.plans.fetching import fetch_once
    from sourcegauge.plans.outputs import is_written, write_once

    done = done_keys.select("repo_key").distinct()

    def process(batch: DataFrame, batch_id: int) -> None:
        if is_written(spark, R.batch_folder(results, batch_id)):
            # Reading the batch is what brings the state of seen keys up to date.
            batch.write.format("noop").mode("overwrite").save()
            return
        _write_rejects(batch, quarantine, batch_id)
        folder = R.batch_folder(files, batch_id)
        accepted = batch.where("ok").select("repo_key", "repository_url").join(done, "repo_key", "left_anti")
        new = write_once(spark, f"{folder}/urls", lambda: accepted)
        append_records(spark, new, fetch_once(spark, new, f"{folder}/files", suffix=".py", **fetch_options), results, batch_id)

    return _start(_first_records(records).writeStream.foreachBatch(process), checkpoint, available_now).start()


def read_stream_reports(spark: SparkSession, results: str) -> DataFrame:
    """All records appended by the streaming report job, with their repo_key."""
    rows = R.read_results(spark, results).select(*[f.name for f in schemas.REPO_REPORT.fields])
    return rows.withColumn("repo_key", text.repo_key(F.col("repository_url"))).select(
        "repo_key", *[f.name for f in schemas.REPO_REPORT.fields]
    )
