import datetime as dt

import pytest

from sourcegauge import schemas
from sourcegauge.plans.corpus import Corpus

from golden import BASE, EXPECTED, FILES, repo_files_frame, repo_files_rows


def report_of(spark, rows):
    corpus = Corpus(spark, "unused", repo_files=repo_files_frame(spark, rows))
    return {r["repository_url"]: r for r in corpus.report.collect()}, corpus


def test_golden_reports(spark):
    got, _ = report_of(spark, repo_files_rows())
    assert set(got) == {BASE + n for n in FILES}
    for name, exp in EXPECTED.items():
        r = got[BASE + name]
        lines, libs, nest, dup, params, variables, malformed = exp
        assert r["numberOfLines"] == lines, name
        assert r["libraries"] == libs, name
        assert r["nestingFactor"] == pytest.approx(nest), name
        if dup is None:
            assert r["codeDuplication"] is None
        else:
            assert r["codeDuplication"] == pytest.approx(dup), name
        assert r["averageParameters"] == pytest.approx(params), name
        assert r["averageVariables"] == pytest.approx(variables), name
        assert r["malformed_import_lines"] == malformed, name
        assert r["fetch_error"] is None


def test_failed_fetch_and_latest_snapshot(spark):
    rows = repo_files_rows()
    later = dt.datetime(2026, 3, 9)
    # A newer failed fetch of beta hides its earlier files.
    rows.append((900, BASE + "beta", later, None, None, "clone failed"))
    # A retried write repeats a whole fetch of alpha.
    rows += [r for r in repo_files_rows() if r[1] == BASE + "alpha"]
    got, corpus = report_of(spark, rows)
    beta = got[BASE + "beta"]
    assert (beta["numberOfLines"], beta["libraries"], beta["codeDuplication"], beta["fetch_error"]) == (0, "[]", None, "clone failed")
    assert got[BASE + "alpha"]["numberOfLines"] == 16
    assert corpus.snapshot.where("repository_url like '%alpha'").count() == 4


def test_copying_files_doubles_lines_and_keeps_means(spark):
    rows = repo_files_rows()
    copies = [(f, u, t, "copy/" + p, c, e) for (f, u, t, p, c, e) in rows if u.endswith("alpha")]
    got, _ = report_of(spark, rows + copies)
    alpha = got[BASE + "alpha"]
    assert alpha["numberOfLines"] == 32
    assert alpha["nestingFactor"] == pytest.approx(2 / 3)
    assert alpha["averageParameters"] == pytest.approx(2.5)
    assert alpha["averageVariables"] == pytest.approx(4 / 22)
    assert 0 <= alpha["codeDuplication"] < 100


def test_line_classes_of_golden_files(spark):
    corpus = Corpus(spark, "unused", repo_files=repo_files_frame(spark))
    rows = corpus.features.where("repository_url like '%beta'").orderBy("line_no").collect()
    assert [r["line_class"] for r in rows] == ["code"] * 5 + ["fence", "docstring", "docstring"]
    assert [r["counted"] for r in rows] == [True, True, True, False, True, False, False, False]
    marks = corpus.features.where("is_loop and repository_url like '%beta'").orderBy("line_no").collect()
    assert [(r["indent"], r["anchor"]) for r in marks] == [(0, None), (0, None), (2, None), (0, 2), (4, 2)]
    empty = corpus.features.where("path = 'pkg/__init__.py'").collect()
    assert len(empty) == 1 and empty[0]["line_no"] is None
