"""Queue tables stored as one file or as a folder of part files, and gap-free numbering."""

import shutil

import pytest
from pyspark.sql import functions as F

from sourcegauge.operators.common import dense_rank_order
from sourcegauge.plans import streams
from sourcegauge.sources.legacy import parse_legacy_lines

JOBS = [
    streams.stream_dedup_urls,
    streams.stream_url_quarantine,
    streams.stream_request_counts,
    streams.ingest_rate_by_hour,
    streams.stream_repo_reports,
]


@pytest.fixture(scope="module")
def both_shapes(spark, data_dir, tmp_path_factory):
    one, parts = tmp_path_factory.mktemp("one-file"), tmp_path_factory.mktemp("part-files")
    for name in ("url_messages", "repo_files", "result_log", "url_list"):
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", one)
        spark.read.parquet(f"{one}/{name}.parquet").repartition(4).write.parquet(f"{parts}/{name}.parquet")
    return str(one), str(parts)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_streams_read_both_shapes_of_a_table(spark, both_shapes, job):
    one, parts = (job(spark, tables) for tables in both_shapes)
    key = "repo_key" if "repo_key" in one.columns else one.columns[0]
    found = sorted(str(r[0]) for r in one.select(key).collect())
    assert found
    assert found == sorted(str(r[0]) for r in parts.select(key).collect())


def test_numbers_have_no_gaps_over_many_partitions(spark):
    n = 3_000_000
    rows = spark.range(0, n, 1, 40).select(F.xxhash64("id").alias("k"))
    got = dense_rank_order(rows, [F.col("k")]).agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).first()
    assert tuple(got) == (1, n, n)


def test_log_lines_must_be_one_object_with_a_text_url(spark):
    lines = [
        '{"repository_url":"a","numberOfLines":1},',
        '{"repository_url":"a","numberOfLines":1},{"repository_url":"b","numberOfLines":1},',
        '{"repository_url":5,"numberOfLines":1,"note":{"repository_url":"q"}},',
    ]
    log = spark.createDataFrame([("w", i, line) for i, line in enumerate(lines)], "instance string, line_no long, line string")
    rows = parse_legacy_lines(log.withColumn("shipped_at", F.current_timestamp())).orderBy("line_no").collect()
    assert [r.good for r in rows] == [True, False, False]
