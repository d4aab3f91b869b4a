import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sourcegauge.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(level, proofs):
    """The root of a list of (hash, members); adds to each member's proof."""
    while len(level) > 1:
        runs = [level[i : i + 3] for i in range(0, len(level), 3)]
        for run in runs:
            for own, members in run:
                for member in members:
                    proofs[member].extend(h for h, _ in run if h is not own)
        level = [(sha(*(h for h, _ in run)), [m for _, members in run for m in members]) for run in runs]
    return level[0]


def expected(rows):
    proofs = {i: [] for i in range(len(rows))}
    sources = {}
    for i, row in enumerate(rows):
        sources.setdefault(row[1], []).append(i)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops = []
    for source in order:
        members = sorted(sources[source], key=lambda i: rows[i][0])
        tops.append(climb([(leaf(rows[i]), [i]) for i in members], proofs))
    subroots = {i: top for top, members in tops for i in members}
    root = climb(tops, proofs)[0]
    return {rows[i][0]: (leaf(rows[i]), subroots[i], root, sha(*proofs[i])) for i in proofs}


@pytest.mark.parametrize("sizes", [[1], [1, 1], [3, 1, 4], [9, 10, 2, 1, 27, 28], [2300, 5, 1, 729, 730]])
def test_proofs_match_hashing_one_by_one(spark, sizes):
    rng = random.Random(len(sizes))
    names = [None, "é", "b", "Z", "日", "a"]
    ids = rng.sample(range(10**6), sum(sizes))
    rows = [(ids.pop(), names[i], rng.choice([None, "", "x\ny", "é" * rng.randint(1, 9)])) for i, n in enumerate(sizes) for _ in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    shown = manifest.row_hash(["doc_id", "source", F.replace("text", F.lit("\n"), F.lit(""))])
    proven = manifest.prove(docs.withColumn("shown", shown), COLUMNS, carry=("shown",))
    found = proven.withColumn("folded", manifest.folded("shown")).withColumn("proof", manifest.proof_hash()).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in found} == expected(rows) and len(found) == len(rows)
    changed = {i for i, _, text in rows if text == "x\ny"}
    assert {r.doc_id for r in found if r.folded != r.root} == changed


def test_odd_rows_and_empty_tables(spark):
    rows = [(None, None, None), (None, None, None), (1, "a", "x"), (1, "a", "y"), (1, "a", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("hash", F.lit(1))
    found = manifest.prove(docs, COLUMNS).withColumn("folded", manifest.folded("leaf")).collect()
    assert len(found) == 5 and all(r.folded == r.root for r in found)
    assert manifest.prove(docs.limit(0), COLUMNS).count() == 0
