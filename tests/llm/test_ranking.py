import math
import random
import re
from collections import Counter

import pytest

from sourcegauge.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best(docs, query, k):
    """Scores of every document, one by one."""
    bags = [(i, Counter(terms(text))) for i, text in docs]
    sizes = [bag.total() for _, bag in bags if bag]
    found = []
    for i, bag in bags:
        spread = 25 + 75 * bag.total() * len(sizes) // max(1, sum(sizes))
        score = 0
        for term, times in Counter(terms(query)).items():
            if bag[term]:
                weight = math.floor(1000 * math.log((2 * len(sizes) + 2) / (2 * sum(term in b for _, b in bags) + 1)))
                score += times * weight * (1_000_000_000 * bag[term] // (1000 * bag[term] + 8 * spread))
        if score > 0:
            found.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    words = [a + b for a in "aeiouäß" for b in "bcdfgh"] + ["AB", "日本", "x-y", "é_é", "3D"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(0, 60))) for _ in range(400)]
    odd = [None, "", " ,\n", "ab " * 20_000, "ab", " "]
    return list(enumerate(texts + odd + texts[:30] + [texts[0]] * 40))


@pytest.mark.parametrize("rows_at_once", [10_000, 16])
def test_ranks_match_scoring_every_document(spark, docs, rows_at_once):
    queries = [(i, text) for i, text in docs[:60] if text] + [(900, None), (901, "nowhere"), (902, "AB ab 日本! ab"), (902, "AB ab 日本! ab")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    try:
        found = ranking.rank(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), k=7)
        rows = found.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for item, text in queries:
        assert sorted((r.rank, r.doc_id, r.score) for r in rows if r.item_id == item) == best(docs, text, 7)


def test_query_sets_in_turns_and_empty_tables(spark, docs, monkeypatch):
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as id", "3 as terms")
    queries = table.limit(20).selectExpr("doc_id as item_id", "text", "5 as rank")
    whole = sorted(tuple(r) for r in ranking.rank(table, queries).collect())
    monkeypatch.setattr(ranking, "QUERY_BYTES_AT_ONCE", 1000)
    assert sorted(tuple(r) for r in ranking.rank(table, queries).collect()) == whole
    assert ranking.rank(table.limit(0), queries).count() == ranking.rank(table, queries.limit(0)).count() == 0


def test_repeated_and_null_ids_are_ranked_apart(spark):
    rows = [(None, "red fox"), (1, "red fox"), (1, "red fox"), (2, "blue")]
    found = ranking.rank(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, "fox")], "item_id int, text string"))
    assert [(r.rank, r.doc_id) for r in found.orderBy("rank").collect()] == [(1, 1), (2, 1), (3, None)]
