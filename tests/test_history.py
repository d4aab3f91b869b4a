"""History, trends, families and records by host against plain counts and full recounts."""

import random
from datetime import datetime, timedelta, timezone

from sourcegauge import schemas
from sourcegauge.operators import duplicates as D
from sourcegauge.plans import batch, history
from sourcegauge.plans.corpus import Corpus

MONDAY = datetime(2026, 3, 2, tzinfo=timezone.utc)
LINES = ["import os", "import sys, re", "x = 1", "def f(a, b):", "  for i in x:", "    for j in i:", '"""', "# c", "", "importx"]


def fetches(rng, repos=4, times=5):
    """Rows of successive fetches, each with random edits, as repo_files."""
    rows, number = [], 0
    for repo in range(repos):
        tree = {}
        for time in range(times):
            for _ in range(rng.randint(0, 3)):
                path = rng.choice(["a.py", "b/c.PY", "d.py", "é.py", "readme.md"])
                tree[path] = rng.choice([None, "", "\n".join(rng.choices(LINES, k=rng.randint(1, 12)))])
                if rng.random() < 0.2:
                    del tree[path]
            number += 1
            at = MONDAY + timedelta(days=3 * time, hours=repo)
            own = [(number, f"r{repo}", at, p, None if t is None else t.encode(), None) for p, t in tree.items()]
            rows += own or [(number, f"r{repo}", at, None, None, "failed")]
    return rows


def test_history_equals_measuring_every_fetch_anew(spark, tmp_path):
    rows = fetches(random.Random(8))
    frame = lambda some: spark.createDataFrame(some * 2, schemas.REPO_FILES)
    early = [r for r in rows if r[2] < MONDAY + timedelta(days=7)]
    store = str(tmp_path / "store")
    history.repo_history(spark, frame(early), store, "1")
    found = history.repo_history(spark, frame(rows), store, "2").collect()
    trees = {}
    for number, repo, at, path, content, _ in rows:
        if path:
            trees.setdefault((repo, number), {})[path] = content or b""
    assert {(r.repository_url, r.fetch_id) for r in found} == set(trees) and len(found) == len(trees)
    for r in found:
        own = Corpus(spark, "", repo_files=frame([x for x in rows if x[0] == r.fetch_id])).report.first()
        assert [r[c] for c in history.FIGURES] == [own[c] for c in history.FIGURES]
        python = lambda tree: {p: c for p, c in tree.items() if p.lower().endswith(".py")}
        now = python(trees[r.repository_url, r.fetch_id])
        before = python(next((trees[k] for k in sorted(trees, reverse=True) if k[0] == r.repository_url and k[1] < r.fetch_id), {}))
        both = now.keys() & before.keys()
        assert (r.n_added, r.n_removed, r.n_modified) == (len(now) - len(both), len(before) - len(both), sum(now[p] != before[p] for p in both))
    lines = [spark.read.parquet(f"{store}/run={i}/lines").select("h").distinct().collect() for i in (1, 2)]
    assert not set(lines[0]) & set(lines[1])
    history.repo_history(spark, frame(rows), store, "3")
    assert spark.read.parquet(f"{store}/run=3/lines").count() == spark.read.parquet(f"{store}/run=3/history").count() == 0


def test_trends_match_counting(spark, tmp_path):
    rows = fetches(random.Random(9), repos=6)
    found = history.library_trends(spark, spark.createDataFrame(rows, schemas.REPO_FILES), str(tmp_path), "1").collect()
    week = lambda at: (at - timedelta(days=at.weekday())).date()
    active, users = {}, {}
    for number, repo, at, path, content, _ in rows:
        if path:
            active.setdefault(week(at), set()).add(repo)
        if path and path.lower().endswith(".py"):
            one = Corpus(spark, "", repo_files=spark.createDataFrame([(number, repo, at, path, content, None)], schemas.REPO_FILES)) if content and b"import" in content else None
            for token in one.libraries.first().libraries if one else []:
                users.setdefault((week(at), token), set()).add(repo)
    assert {(r.week_start, r.token): (r.n_repos, r.n_fetched) for r in found} == {k: (len(v), len(active[k[0]])) for k, v in users.items()}


def test_family_report(spark):
    files = {"a": {"1.py": "x", "2.py": "y", "3.py": ""}, "b": {"9.py": "x", "2.py": "y\nz"}, "c": {"1.py": "q", "4.py": "q"}}
    rows = [(i, url, MONDAY, p, t.encode(), None) for i, (url, tree) in enumerate(files.items()) for p, t in tree.items()]
    c = Corpus(spark, "", repo_files=spark.createDataFrame(rows, schemas.REPO_FILES))
    families = spark.createDataFrame([("a", "a", 2), ("b", "a", 2)], "repository_url string, family_id string, family_size long")
    (row,) = D.fork_family_report(families, c.python_files, c.report).collect()
    import hashlib

    assert row.shared_files == [hashlib.sha256(b"x").hexdigest()]
    assert (row.family_id, row.largest_url, row.lines_min, row.lines_max, row.duplication_max) == ("a", "b", 2, 3, 0.0)


def test_records_by_host_find_every_spelling(spark):
    rows = [(1, "https://h.example/o/r.git", MONDAY, "a.py", b"x = 1\n", None), (2, "git@h.example:o/r", MONDAY + timedelta(1), "a.py", b"x\ny\n", None)]
    c = Corpus(spark, "", repo_files=spark.createDataFrame(rows, schemas.REPO_FILES))
    urls = [" HTTPS://me@H.example/o/r/ ", "https://h.example/o/r", "https://h.example/other/r", "https://h.example/r", "x", "git@h.example:a/b/C.git.git", "https://h.example/o/.git"]
    listed = spark.createDataFrame([(u, i) for i, u in enumerate(urls)], "repository_url string, seq long")
    found = {(r.host, r.owner, r.name): r for r in batch.report_by_host(listed, c.repositories, c.report).collect()}
    assert set(found) == {("h.example", "o", "r"), ("h.example", "other", "r"), ("h.example", "a/b", "C.git")}
    one = found["h.example", "o", "r"]
    assert (one.repository_url, one.measured_url, one.numberOfLines) == (urls[0], "git@h.example:o/r", 2)
    assert (found["h.example", "other", "r"].measured_url, found["h.example", "other", "r"].libraries) == (None, "[]")
