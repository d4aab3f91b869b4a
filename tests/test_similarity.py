"""Set-similarity queries checked against brute force over all pairs."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from sourcegauge.operators import duplicates as D
from sourcegauge.operators import libraries as LB
from sourcegauge.plans.corpus import Corpus

from golden import FETCHED, repo_files_frame


def _make_corpus_rows(seed=7):
    """Made-up repositories: a base module copied with light edits, forks sharing
    most files, byte-identical vendored files and unrelated code."""
    rng = random.Random(seed)
    base = [f"value_{i} = compute({i}, {i * 3})" for i in range(30)]
    files = {}
    files[("r1", "m.py")] = "\n".join(base) + "\n"
    edited = base[:]
    edited[5] = "value_5 = compute(5, 99)"
    files[("r2", "m.py")] = "\n".join(edited) + "\n"  # 29 of 31 texts shared
    heavier = base[:20] + [f"other_{i} = 1" for i in range(10)]
    files[("r3", "m.py")] = "\n".join(heavier) + "\n"  # below 0.7
    files[("r4", "m.py")] = "\n".join(base) + "\n# trailing comment\n"  # same lines, other bytes
    files[("r5", "m.py")] = "\n".join(base) + "\n"  # identical bytes to r1
    files[("r1", "small.py")] = "a = 1\nb = 2\n"  # too few lines
    vend = "".join(f"def helper_{i}(x):\n    return x + {i}\n" for i in range(8))
    for r in ("r6", "r7", "r8"):
        files[(r, "vendor/six.py")] = vend
    files[("r6", "app.py")] = "import os\nprint(1)\n"
    files[("r7", "app.py")] = "import os\nprint(1)\n"
    files[("r8", "other.py")] = "x = 2\n"
    files[("r9", "solo.py")] = "".join(f"solo_{rng.randint(0, 10**6)} = {i}\n" for i in range(15))
    rows = []
    for i, ((repo, path), content) in enumerate(sorted(files.items())):
        rows.append((1000 + int(repo[1:]), "https://h.example/o/" + repo, FETCHED, path, content.encode(), None))
    return rows


def brute_force_pairs(features, hashed):
    code = features.where("line_class = 'code'").select("repository_url", "path", "line").collect()
    sets = {}
    for r in code:
        sets.setdefault((r[0], r[1]), set()).add(r[2])
    h = {(r[0], r[1]): r[2] for r in hashed.collect()}
    out = {}
    keys = sorted(k for k, v in sets.items() if len(v) >= 10)
    for a, b in itertools.combinations(keys, 2):
        if a[0] == b[0] or h[a] == h[b]:
            continue
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        out[(a, b)] = j
    return out


def check_near_duplicates(corpus):
    got = D.near_duplicate_files(corpus.python_files).collect()
    pairs = {((r.repo_a, r.path_a), (r.repo_b, r.path_b)): r.similarity for r in got}
    assert len(pairs) == len(got)
    truth = brute_force_pairs(corpus.features, D.content_hashes(corpus.python_files).select("repository_url", "path", "h"))
    for key, j in truth.items():
        if j >= 0.9:
            assert key in pairs, key
    for key, sim in pairs.items():
        assert key in truth
        assert sim == pytest.approx(truth[key])
        assert sim >= 0.7
        assert key[0] < key[1]
    return pairs


def test_near_duplicates_made_up(spark):
    corpus = Corpus(spark, "unused", repo_files=repo_files_frame(spark, _make_corpus_rows()))
    pairs = check_near_duplicates(corpus)
    u = "https://h.example/o/"
    assert ((u + "r1", "m.py"), (u + "r2", "m.py")) in pairs
    assert ((u + "r1", "m.py"), (u + "r4", "m.py")) in pairs
    assert ((u + "r1", "m.py"), (u + "r5", "m.py")) not in pairs  # byte-identical


def test_near_duplicates_tables(spark, small_tables):
    check_near_duplicates(Corpus(spark, small_tables))


def brute_force_families(python_files):
    rows = D.content_hashes(python_files).select("repository_url", "h").distinct().collect()
    sets = {}
    for r in rows:
        sets.setdefault(r[0], set()).add(r[1])
    parent = {k: k for k in sets}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) * 2 >= len(sets[a] | sets[b]):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in sets:
        groups.setdefault(find(k), []).append(k)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("source", ["made_up", "tables"])
def test_fork_families(spark, small_tables, source):
    if source == "made_up":
        corpus = Corpus(spark, "unused", repo_files=repo_files_frame(spark, _make_corpus_rows()))
    else:
        corpus = Corpus(spark, small_tables)
    got = {r.repository_url: (r.family_id, r.family_size) for r in D.fork_families(corpus.python_files).collect()}
    assert got == brute_force_families(corpus.python_files)
    if source == "made_up":
        assert len(got) > 0


def test_fork_families_chain_and_identical_sets(spark):
    # Made-up repositories; each number stands for one distinct file content.
    holdings = {
        "a": {1, 2, 3, 4},
        "b": {2, 3, 4, 5},  # 0.6 with a
        "c": {3, 4, 5, 6},  # 0.6 with b, 1/3 with a: joined through b
        "g": {1, 2, 3, 4},  # same set as a
        "d": {10, 11},
        "e": {10, 11},  # same set as d, linked to nothing else
        "f": {20},  # alone
    }
    rows = [
        (2000 + i, "https://h.example/o/" + repo, FETCHED, f"f{k}.py", f"value = {k}\n".encode(), None)
        for i, (repo, ks) in enumerate(sorted(holdings.items()))
        for k in sorted(ks)
    ]
    corpus = Corpus(spark, "unused", repo_files=repo_files_frame(spark, rows))
    got = {r.repository_url[len("https://h.example/o/"):]: (r.family_id, r.family_size) for r in D.fork_families(corpus.python_files).collect()}
    first = "https://h.example/o/a"
    pair = "https://h.example/o/d"
    assert got == {"a": (first, 4), "b": (first, 4), "c": (first, 4), "g": (first, 4), "d": (pair, 2), "e": (pair, 2)}


def test_connected_components_long_chain(spark):
    n = 60
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(n)], "src string, dst string")
    labels = {r.node: r.label for r in D.connected_components(edges).collect()}
    assert set(labels.values()) == {"n000"} and len(labels) == n + 1


def test_frequent_library_sets_brute_force(spark, small_tables):
    corpus = Corpus(spark, small_tables)
    libs = {r.repository_url: set(r.libraries) for r in corpus.libraries.collect() if r.libraries}
    n = len(libs)
    got = {tuple(r["items"]): (r["n_repos"], r["support"]) for r in LB.frequent_library_sets(corpus.features, 0.2, 3).collect()}
    tokens = sorted(set().union(*libs.values()))
    support = {}
    frequent1 = [t for t in tokens if sum(t in s for s in libs.values()) >= 0.2 * n]
    for k in (1, 2, 3):
        for combo in itertools.combinations(frequent1, k):
            c = sum(all(t in s for t in combo) for s in libs.values())
            if c >= 0.2 * n:
                support[combo] = c
    assert set(got) == set(support)
    for items, (count, sup) in got.items():
        assert count == support[items]
        assert sup == pytest.approx(count / n)


def test_pairs_within_groups_split_over_cells(spark):
    from sourcegauge.operators.common import pairs_within_groups

    rows = [("big", f"t{i:02d}") for i in range(20)] + [("small", "x"), ("small", "y"), ("one", "z")]
    df = spark.createDataFrame(rows, "g string, item string")
    got = [(r.g, r.item_a, r.item_b) for r in pairs_within_groups(df, "g", "item", cell_items=3).collect()]
    want = [(g, a, b) for g in ("big", "small", "one") for a in [i for gg, i in rows if gg == g]
            for b in [i for gg, i in rows if gg == g] if a < b]
    assert sorted(got) == sorted(want)


def test_set_signatures_verify_collisions(spark):
    # Made-up hashes: only the first 15 hex digits are non-zero, so the piece
    # sums are easy to make equal. x = {1, 4} and y = {2, 3} share every sum and
    # the size, but differ; p and q hold the same set; s is alone.
    def h(v):
        return f"{v:015x}" + "0" * 49

    rows = [("x", h(1)), ("x", h(4)), ("y", h(2)), ("y", h(3)), ("p", h(9)), ("p", h(11)), ("q", h(11)), ("q", h(9)), ("s", h(7))]
    sigs = {r.repository_url: r.sig for r in D.set_signatures(spark.createDataFrame(rows, "repository_url string, h string")).collect()}
    assert set(sigs) == {"x", "y", "p", "q", "s"}
    assert sigs["x"] != sigs["y"]
    assert sigs["p"] == sigs["q"]
    assert len({sigs["x"], sigs["y"], sigs["p"], sigs["s"]}) == 4
