"""Streams equal their batch definitions, also across a restart and a replayed batch."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sourcegauge.operators import intake as IN
from sourcegauge.plans.batch import measure_urls
from sourcegauge.plans.corpus import Corpus
from sourcegauge.sources.intake import decode_queue_records, queue_records_stream, read_url_stream
from sourcegauge.streaming import queue as Q


@pytest.fixture(scope="module")
def landing(spark, small_tables):
    """The queue table split into two landed files by producer time."""
    folder = tempfile.mkdtemp(prefix="queue-")
    msgs = spark.read.parquet(os.path.join(small_tables, "url_messages.parquet"))
    cut = msgs.approxQuantile("offset", [0.5], 0.0)[0]
    first = os.path.join(folder, "part-1")
    second = os.path.join(folder, "part-2")
    msgs.where(F.col("offset") <= cut).coalesce(1).write.parquet(first)
    msgs.where(F.col("offset") > cut).coalesce(1).write.parquet(second)
    return folder, glob.glob(first + "/*.parquet")[0], glob.glob(second + "/*.parquet")[0], msgs


def _run_twice(spark, landing, start):
    """Run a stream over the first file, stop, land the second, restart."""
    folder, f1, f2, _ = landing
    inbox = tempfile.mkdtemp(prefix="inbox-")
    os.symlink(f1, os.path.join(inbox, "a.parquet"))
    run = tempfile.mkdtemp(prefix="run-")
    q = start(queue_records_stream(spark, inbox), run)
    q.awaitTermination()
    os.symlink(f2, os.path.join(inbox, "b.parquet"))
    # Replay: forget the last committed batch so it runs again after the restart.
    commits = sorted(glob.glob(os.path.join(run, "checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), "." + os.path.basename(last) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)
    q = start(queue_records_stream(spark, inbox), run)
    q.awaitTermination()
    assert q.exception() is None
    return run


def _keyed_batch(msgs):
    urls = read_url_stream(msgs)
    return IN.repo_keys(urls).where(F.col("repo_key") != "")


def test_stream_dedup_urls(spark, landing):
    run = _run_twice(spark, landing, lambda s, r: Q.stream_dedup_urls(s, f"{r}/out", f"{r}/checkpoint", available_now=True))
    got = spark.read.parquet(f"{run}/out").collect()
    keys = [r.repo_key for r in got]
    assert len(keys) == len(set(keys))
    batch = _keyed_batch(landing[3])
    expected = {r.repo_key for r in batch.select("repo_key").distinct().collect()}
    assert set(keys) == expected
    valid = {(r.repo_key, r.repository_url) for r in batch.select("repo_key", "repository_url").distinct().collect()}
    assert all((r.repo_key, r.repository_url) in valid for r in got)


def test_stream_request_counts(spark, landing):
    run = _run_twice(spark, landing, lambda s, r: Q.stream_request_counts(s, f"{r}/out", f"{r}/checkpoint", available_now=True))
    got = {tuple(r) for r in Q.latest_request_counts(spark, f"{run}/out").collect()}
    batch = _keyed_batch(landing[3]).groupBy("repo_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp"), F.max("timestamp")
    )
    assert got == {tuple(r) for r in batch.collect()}


def test_stream_url_quarantine(spark, landing):
    run = _run_twice(spark, landing, lambda s, r: Q.stream_url_quarantine(s, f"{r}/out", f"{r}/checkpoint", available_now=True))
    got = [tuple(r) for r in spark.read.parquet(f"{run}/out").collect()]
    msgs = landing[3]
    expected = IN.queue_rejects(decode_queue_records(msgs.dropDuplicates(["partition", "offset"])))
    assert sorted(got, key=repr) == sorted((tuple(r) for r in expected.collect()), key=repr)


def test_ingest_rate_by_hour(spark, landing):
    run = _run_twice(spark, landing, lambda s, r: Q.stream_ingest_rate(s, f"{r}/out", f"{r}/checkpoint", available_now=True))
    emitted = spark.read.parquet(f"{run}/out")
    starts = [r.window_start for r in emitted.collect()]
    assert len(starts) == len(set(starts))
    final = {r.window_start: r for r in Q.close_open_windows(emitted, landing[3]).collect()}
    full = {r.window_start: r for r in Q.hourly_intake(landing[3]).collect()}
    latest = landing[3].agg(F.max("timestamp")).first()[0]
    import datetime as dt

    # Only records more than four days older than the newest one may be left out.
    assert set(final) <= set(full)
    for start, row in full.items():
        got = final.get(start)
        if row.window_end > latest - dt.timedelta(days=4):
            assert got is not None and tuple(got) == tuple(row), start
        elif got is not None:
            assert got.n_records <= row.n_records and got.n_urls <= row.n_urls


def test_stream_repo_reports(spark, landing, small_tables):
    corpus = Corpus(spark, small_tables)
    done = corpus.done_keys
    reports_table = tempfile.mkdtemp(prefix="reports-") + "/t"
    corpus.report.write.parquet(reports_table)
    reports = spark.read.parquet(reports_table)
    run = _run_twice(
        spark,
        landing,
        lambda s, r: Q.stream_repo_reports(
            spark, s, reports, done, f"{r}/results", f"{r}/quarantine", f"{r}/checkpoint", available_now=True
        ),
    )
    got = Q.read_stream_reports(spark, f"{run}/results").collect()
    keys = [r.repo_key for r in got]
    assert len(keys) == len(set(keys))
    batch = _keyed_batch(landing[3]).join(done, "repo_key", "left_anti")
    assert set(keys) == {r.repo_key for r in batch.select("repo_key").distinct().collect()}
    urls = spark.createDataFrame([(r.repository_url,) for r in got], "repository_url string")
    expected = {r.repository_url: tuple(r) for r in measure_urls(spark, corpus.repo_files, urls).collect()}
    for r in got:
        assert tuple(r)[1:] == expected[r.repository_url]
    quarantined = spark.read.parquet(f"{run}/quarantine/batch=*").collect()
    positions = [(r.partition, r.position) for r in quarantined]
    assert len(positions) == len(set(positions))
