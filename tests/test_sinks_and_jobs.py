"""Sinks round-trip, batch jobs are idempotent, approximate figures stay in bounds."""

import math
import os
import subprocess
import tempfile

import pytest
from pyspark.sql import functions as F

from sourcegauge import schemas
from sourcegauge.functions.utf8 import utf8_error_stats
from sourcegauge.operators import intake as IN
from sourcegauge.operators import lines as L
from sourcegauge.operators import summary as SM
from sourcegauge.plans import batch as B
from sourcegauge.plans.corpus import Corpus
from sourcegauge.sinks import results as R
from sourcegauge.sources import legacy

from golden import BASE, repo_files_frame


@pytest.fixture(scope="module")
def corpus(spark, small_tables):
    return Corpus(spark, small_tables)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_jsonl_round_trip_and_retry(spark, corpus):
    folder = tempfile.mkdtemp(prefix="results-")
    report = corpus.report
    assert _rows(R.append_jsonl(report, folder, batch_id=3)) == _rows(report)
    again = R.append_jsonl(report, folder, batch_id=3)  # a retried batch
    assert _rows(again) == _rows(report)
    assert R.read_results(spark, folder).count() == report.count()
    other = R.append_jsonl(report.limit(2), folder, batch_id=4)
    assert other.count() == 2 and R.read_results(spark, folder).count() == report.count() + 2


def test_legacy_lines_read_back(spark, corpus):
    report = corpus.report
    lines = R.legacy_lines(report)
    assert all(r.line.endswith("},") for r in lines.collect())
    log = lines.select(
        F.lit("w").alias("instance"),
        F.row_number().over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("repository_url")).cast("long").alias("line_no"),
        F.current_timestamp().alias("shipped_at"),
        "line",
    )
    back = {r.repository_url: r for r in legacy.read_legacy_results(log).collect()}
    for r in report.collect():
        b = back[r.repository_url]
        assert (b.numberOfLines, b.libraries) == (r.numberOfLines, r.libraries)
        assert b.nestingFactor == r.nestingFactor and b.averageVariables == r.averageVariables
        if r.codeDuplication is None:
            assert b.codeDuplication is None
        else:
            assert b.codeDuplication == pytest.approx(r.codeDuplication, rel=1e-6)
    first = lines.first().line
    assert first.startswith('{"repository_url":') and '"averageVariables":' in first


def test_legacy_parsing_cases(spark):
    # Made-up log lines: good, NaN in both spellings, wrong types, truncated, empty.
    cases = [
        ('{"repository_url":"u1","numberOfLines":3,"libraries":"[os]","nestingFactor":1.0,"codeDuplication":"NaN","averageParameters":0.0,"averageVariables":0.5},', True),
        ('{"repository_url":"u2","numberOfLines":"3","codeDuplication":NaN}  ,  ', True),
        ('{"repository_url":5,"numberOfLines":3},', False),
        ('{"repository_url":"u3","numberOf', False),
        ("", False),
        ("[1,2],", False),
    ]
    log = spark.createDataFrame([("w", i, None, line) for i, (line, _) in enumerate(cases)], schemas.RESULT_LOG)
    good = {r.line_no: r for r in legacy.read_legacy_results(log).collect()}
    assert set(good) == {i for i, (_, ok) in enumerate(cases) if ok}
    assert good[0].codeDuplication is None and good[0].numberOfLines == 3
    assert good[1].numberOfLines is None and good[1].codeDuplication is None
    assert legacy.legacy_quarantine(log).count() == 4


def test_upsert_is_idempotent(spark, corpus):
    table = tempfile.mkdtemp(prefix="stored-") + "/t"
    R.stored_from_merged(corpus.stored).write.parquet(table)
    batch = R.keyed(corpus.report)
    once = _rows(R.upsert_results(spark, batch, table).drop("written_at"))
    twice = _rows(R.upsert_results(spark, batch, table).drop("written_at"))
    assert once == twice
    keys = [r[0] for r in once]
    assert len(keys) == len(set(keys))


def test_batch_job_rerun_appends_nothing(spark, corpus):
    results = tempfile.mkdtemp(prefix="results-")
    quarantine = tempfile.mkdtemp(prefix="quarantine-")
    args = (spark, corpus.url_list, corpus.result_log, corpus.repo_files, results, quarantine)
    first = _rows(B.repo_report_batch(*args, batch_id=1))
    assert len(first) > 0
    second = B.repo_report_batch(*args, batch_id=2)
    assert second.count() == 0
    retried = B.repo_report_batch(*args, batch_id=1)  # a retry of batch 1 rewrites it
    assert _rows(retried) == first
    assert R.read_results(spark, results).count() == len(first)


def test_refresh_second_run_measures_nothing(spark, corpus):
    table = tempfile.mkdtemp(prefix="stored-") + "/t"
    R.stored_from_merged(corpus.stored).write.parquet(table)
    due = B.refresh_changed_repos(spark, spark.read.parquet(table), corpus.repo_files)
    assert due.count() > 0
    R.upsert_results(spark, due.select("repo_key", *R.LEGACY_FIELDS), table)
    assert B.refresh_changed_repos(spark, R.read_stored(spark, table), corpus.repo_files).count() == 0


def test_approximate_figures_within_bounds(spark, corpus):
    from sourcegauge.operators.libraries import library_usage

    exact = {r.token: r.n_repos for r in library_usage(corpus.features).collect()}
    approx = {r.token: r.approx_n_repos for r in SM.approx_library_counts(corpus.features).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[t] - n) <= 0.2 * n + 1 for t, n in exact.items())
    close = sum(abs(approx[t] - n) <= 0.05 * n + 1 for t, n in exact.items())
    assert close >= 0.99 * len(exact)
    d = SM.approx_distinct_code_lines(corpus.features).first()
    true_d = corpus.features.where("line_class = 'code'").select("line").distinct().count()
    assert abs(d.approx_distinct - true_d) <= 0.05 * true_d
    exact_dup = {r.repository_url: r.code_duplication for r in corpus.measures.collect()}
    for r in SM.approx_code_duplication(corpus.features, corpus.repositories).collect():
        e = exact_dup[r.repository_url]
        if e is None:
            assert r.approx_code_duplication is None
        else:
            assert abs(r.approx_code_duplication - e) <= 0.05 * (100 - e) + 1e-9


def test_metric_quantiles_rank_bound(spark, corpus):
    report = corpus.report.collect()
    for r in SM.metric_quantiles(corpus.report).collect():
        values = sorted(getattr(x, r.metric) for x in report if getattr(x, r.metric) is not None)
        assert r.n == len(values)
        if not values:
            assert r.value is None
            continue
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - r.q * r.n) for k in ranks) <= 0.01 * r.n + 1


def test_sample_is_reproducible_and_unbiased(spark, corpus):
    deduped = IN.dedup_urls(corpus.listed)
    n = deduped.count()
    a = _rows(IN.sample_url_list(deduped, 0.3, seed=1))
    assert a == _rows(IN.sample_url_list(deduped.repartition(5), 0.3, seed=1))
    assert a != _rows(IN.sample_url_list(deduped, 0.3, seed=2))
    assert abs(len(a) - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7)
    assert set(a) <= set(_rows(deduped))


def test_undecodable_counts_match_python(spark, corpus):
    got = {(r.repository_url, r.path): (r.bad_sequences, r.first_bad_offset, r.size_bytes) for r in L.undecodable_files(corpus.python_files).collect()}
    for r in corpus.python_files.collect():
        data = bytes(r.content) if r.content is not None else None
        if data is None:
            continue
        try:
            data.decode("utf-8")
            assert (r.repository_url, r.path) not in got
        except UnicodeDecodeError:
            n, first = utf8_error_stats(data)
            assert got[(r.repository_url, r.path)] == (n, first, len(data))
    assert utf8_error_stats(b"\xef\xbb\xbfok") == (0, None)


def _git(*args, cwd):
    subprocess.run(["git", *args], cwd=cwd, check=True, capture_output=True,
                   env={**os.environ, "GIT_AUTHOR_NAME": "t", "GIT_AUTHOR_EMAIL": "t@e", "GIT_COMMITTER_NAME": "t", "GIT_COMMITTER_EMAIL": "t@e"})


def test_read_url_csv(spark):
    from sourcegauge.sources.intake import read_url_csv

    folder = tempfile.mkdtemp(prefix="upload-")
    # A made-up upload: header, quoted fields, a doubled quote, CR LF, blanks.
    body = 'repository_url\r\n"https://h.example/a/x",\r\n\r\nhttps://h.example/b/y ,extra\r\n"https://h.example/c/""q"""\r\n'
    with open(os.path.join(folder, "urls.csv"), "w", newline="") as fh:
        fh.write(body)
    got = [r.repository_url for r in read_url_csv(spark, folder).orderBy("seq").collect()]
    assert got == ["https://h.example/a/x", "https://h.example/b/y ", 'https://h.example/c/"q"']
    with open(os.path.join(folder, "more.csv"), "w") as fh:
        fh.write("repository_url\nhttps://h.example/d/z\nrepository_url\n")
    both = sorted(r.repository_url for r in read_url_csv(spark, folder).collect())
    assert both == sorted([*got, "https://h.example/d/z", "repository_url"])


def test_interrupted_write_leaves_the_stored_table(spark, tmp_path):
    table = str(tmp_path / "t")
    columns = "repo_key string, repository_url string, numberOfLines long, libraries string, nestingFactor double, codeDuplication double, averageParameters double, averageVariables double"
    record = lambda key, n: (key, f"https://h.example/o/{key}", n, "[]", 0.0, None, 0.0, 0.0)
    R.upsert_results(spark, spark.createDataFrame([record("a", 1), record("b", 2)], columns), table)
    # What a write that stopped half-way leaves: part files without the success mark.
    R.read_stored(spark, table).limit(1).write.parquet(R.version_folder(table, 2))
    os.remove(os.path.join(R.version_folder(table, 2), "_SUCCESS"))
    assert R.read_stored(spark, table).count() == 2
    R.upsert_results(spark, spark.createDataFrame([record("b", 3)], columns), table)
    assert {r.repo_key: r.numberOfLines for r in R.read_stored(spark, table).collect()} == {"a": 1, "b": 3}


def test_from_listed_urls_to_records(spark, tmp_path):
    (tmp_path / "good").mkdir()
    (tmp_path / "good" / "a.py").write_text("import os\nx = 1\n")
    _git("init", "-q", "-b", "master", cwd=tmp_path / "good")
    _git("add", "-A", cwd=tmp_path / "good")
    _git("commit", "-q", "-m", "init", cwd=tmp_path / "good")
    urls = [f"file://{tmp_path}/good", f"file://{tmp_path}/absent"]
    listed = spark.createDataFrame(list(enumerate(["repository_url", *urls], 1)), "line_no long, line string")
    folders = [str(tmp_path / name) for name in ("files", "results", "quarantine")]
    run = lambda batch: B.fetch_report_batch(
        spark, listed, spark.createDataFrame([], schemas.RESULT_LOG), *folders, batch_id=batch, protocols="file"
    )
    records = {r.repo_key: r for r in run(1).collect()}
    assert set(records) == {"good", "absent"}
    assert (records["good"].numberOfLines, records["good"].libraries, records["good"].fetch_error) == (2, "[os]", None)
    assert records["absent"].numberOfLines == 0 and records["absent"].fetch_error
    assert run(2).count() == 0


def test_repository_of_many_files_with_the_same_imports(spark):
    files = spark.range(20_000).select(
        F.lit(1).cast("long").alias("fetch_id"), F.lit("https://h.example/o/r").alias("repository_url"),
        F.current_timestamp().alias("fetched_at"), F.format_string("%05d.py", "id").alias("path"),
        F.concat(F.lit("import b\nimport a\nx = "), (F.col("id") % 10).cast("string")).cast("binary").alias("content"),
        F.lit(None).cast("string").alias("fetch_error"),
    )
    row = Corpus(spark, "", repo_files=files).report.first()
    assert (row.numberOfLines, row.libraries) == (60_000, "[b,a]")
    assert row.codeDuplication == pytest.approx((60_000 - 12) * 100 / 60_000)
