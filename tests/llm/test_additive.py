import random

import numpy as np
import pytest

from sourcegauge.llm import additive


def test_cuts_match_trying_all():
    rng = np.random.default_rng(4)
    for _ in range(50):
        g, w = rng.normal(size=(2, 9, 9))
        w = np.abs(w)
        gain = lambda cells: sum(g[c].sum() ** 2 / (w[c].sum() + 1) for c in cells)
        cut = lambda i, j: [np.s_[a, b] for a in (slice(0, i), slice(i, 9)) for b in (slice(0, j), slice(j, 9))]
        best, values = additive.quarters(g, w, 1.0)
        assert best == pytest.approx(max(gain(cut(i, j)) for i in range(1, 9) for j in range(1, 9)))
        assert len(np.unique(values.round(12))) == 4
        row, weight = g[0], w[0]
        found, at = additive.best_cut(row, weight, 1.0)
        halves = [row[:i].sum() ** 2 / (weight[:i].sum() + 1) + row[i:].sum() ** 2 / (weight[i:].sum() + 1) for i in range(1, 9)]
        assert at == 1 + int(np.argmax(halves)) and found == pytest.approx(max(halves) - row.sum() ** 2 / (weight.sum() + 1))


def test_tables_and_pairs_are_learnt():
    rng = np.random.default_rng(5)
    x = rng.random((6000, 4))
    # The first measure counts alone, the next two only together.
    odds = np.where(x[:, 0] > 0.7, 2.0, -1.0) + np.where((x[:, 1] > 0.5) == (x[:, 2] > 0.5), 2.0, -2.0)
    y = (rng.random(6000) < 1 / (1 + np.exp(-odds))).astype(float)
    model = additive.fit(x[:4000], y[:4000])
    truth = 1 / (1 + np.exp(-odds[4000:]))
    assert np.abs(additive.probabilities(x[4000:], model) - truth).mean() < 0.08
    assert (2, 1) == max(model["pairs"], key=lambda p: np.ptp(p[2]))[:2]


def test_measures_of_known_texts():
    found = dict(zip(additive.MEASURES, additive.measures("Ab ab ab é\nx!\nx!".encode()), strict=True))
    assert found["capitals"] == 1 / 17 and found["other characters"] == 2 / 17 and found["shouts"] == 2 / 17
    assert (found["words"], found["distinct words"], found["repeated lines"]) == (np.log1p(6), 4 / 6, 1 - 2 / 3)
    assert found["doubled words"] == 2 / 5 and found["distinct word pairs"] == 5 / 5
    assert not additive.measures(b"").any()


def test_bad_texts_are_told_from_good_ones(spark):
    # Made-up texts: the bad ones shout, or repeat one word.
    rng = random.Random(6)
    words = lambda: ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 60))]
    bad = [lambda: " ".join(w.upper() + "!!" for w in words()), lambda: " ".join(words()[:1] * 40)]
    rows = [(i, rng.choice(bad)() if i % 4 == 0 else " ".join(words()), int(i % 4 > 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int").withColumnRenamed("good", "score")
    model = additive.train(docs.where("doc_id < 800"), docs.selectExpr("doc_id", "score as good"), "good")
    found = additive.score(docs.where("doc_id >= 800"), model).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 > 0) for r in found) >= 0.98 * len(found) and len(found) == 400
    odd = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "\n", 3), (2, "a " * 300_000, 4)], "doc_id long, text string, __label int")
    scored = additive.score(odd, model)
    assert scored.columns == ["doc_id", "__label", "score"] and all(0 <= r.score <= 1 for r in scored.collect())
    assert additive.score(odd.limit(0), model).count() == 0


def test_without_labels_every_text_scores_the_same(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(1, None), (None, 0)]):
        model = additive.train(docs, spark.createDataFrame(labels, "doc_id long, good int"), "good")
        assert len({r.score for r in additive.score(docs, model).collect()}) == 1
