"""Tasks and plans of the jobs over fetched files keep their size in larger corpora."""

import re

from sourcegauge.operators import packages
from sourcegauge.operators import snapshots as S
from sourcegauge.plans.corpus import Corpus

from golden import FETCHED, repo_files_frame


def _files(spark, n):
    rows = [(1, "https://h.example/o/r", FETCHED, f"m{i}.py", b"import os, \\\n  left\nx = 1; import right\n", None) for i in range(n)]
    return repo_files_frame(spark, rows)


def test_tasks_follow_the_number_of_files(spark, monkeypatch):
    monkeypatch.setattr(S, "FILES_PER_TASK", 5)
    assert S.latest_snapshot_files(_files(spark, 200)).rdd.getNumPartitions() == 40
    assert S.latest_snapshot_files(_files(spark, 1)).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_files_are_split_once_for_import_statements(spark, capsys):
    found = packages.statement_lines(Corpus(spark, "unused", repo_files=_files(spark, 1)).features)
    assert sorted(r.text for r in found.collect()) == ["import os,    left", "x = 1; import right"]
    capsys.readouterr()
    found.explain()
    assert "posexplode" not in capsys.readouterr().out


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return re.sub(r"#\d+L?", "", capsys.readouterr().out)


def test_tasks_that_group_lines_follow_the_number_of_files(spark, monkeypatch, capsys):
    monkeypatch.setattr(S, "FILES_PER_TASK", 5)
    measures = Corpus(spark, "unused", repo_files=_files(spark, 200)).measures
    assert "hashpartitioning(repository_url, line_class, line, 40)" in _plan(measures, capsys)
    row = measures.first()
    assert (row.python_files, row.number_of_lines, row.n_distinct, row.libraries) == (200, 600, 3, ["os,"])


def test_contents_move_once_to_find_current_fetches(spark, monkeypatch, capsys):
    files = _files(spark, 3).unionByName(repo_files_frame(spark, [(0, "https://h.example/o/r", FETCHED, "old.py", b"", None)]))
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Tables that Spark cannot tell to be small.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = S.latest_snapshot_files(files)
        assert "SortMergeJoin" not in _plan(current, capsys)
        monkeypatch.setattr(S, "BROADCAST_FETCHES", 0)
        many = S.latest_snapshot_files(files)
        assert "SortMergeJoin" in _plan(many, capsys)
        assert sorted(r.path for r in current.collect()) == sorted(r.path for r in many.collect()) == ["m0.py", "m1.py", "m2.py"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
