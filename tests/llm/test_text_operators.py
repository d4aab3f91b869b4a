"""Native measures, fingerprints, token ids, byte model, mixing, languages and toxicity on small made-up rows."""

import collections
import math
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sourcegauge.llm import bpe, fingerprints, language, mixing, ppm, quality, toxicity

WORD = r"[^\x20\x09-\x0D]+"
ODD_TEXTS = [None, "", " \n\t", "a", "é😀 日本", "a b c a b c", "x\ny\nx\n\n\nx", "w" * 5000]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    return ODD_TEXTS + ["".join(rng.choice("ab \n#\tc") for _ in range(rng.randint(0, 90))) for _ in range(200)]


def with_ids(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_quality_measures_match_counting(spark, texts):
    def count(text):
        words, text = re.findall(WORD, text or ""), text or ""
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        windows = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(windows)
        repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)}
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in quality.measures(with_ids(spark, texts)).collect():
        assert tuple(row[n] for n in names) == count(row.text)


def test_cascade_verdict_does_not_depend_on_rule_order(spark, texts):
    good = "good plain words all of them differ " + " ".join(chr(97 + i % 26) * (3 + i // 26) for i in range(60))
    poor = ["1 2 3 4 5 6 7 88 99", "one line ...\nand two more…\nthree goes on here", "- a bc def\n* ghi jkl\n• mno pqr"]
    docs = with_ids(spark, [good, *poor, *ODD_TEXTS])
    rules = list(quality.RULES)
    kept = [{r.doc_id for r in docs.where(quality.passes(order)).collect()} for order in (rules, rules[::-1], quality.order_rules(docs))]
    assert kept == [{0}] * 3
    measured = quality.measures(docs)
    assert {r.doc_id for r in measured.where(quality.passes(rules, known=quality.MEASURES)).collect()} == {0}


def test_cascade_measures_no_rejected_text(spark):
    docs = with_ids(spark, ["reject", "keep"])
    fails = quality.Rule("fails on what the first rule rejects", "if(text = 'reject', cast(raise_error('measured') as boolean), false)")
    ordered = [quality.Rule("first", "text = 'reject'"), fails]
    assert [r.text for r in docs.where(quality.passes(ordered)).collect()] == ["keep"]
    with pytest.raises(Exception, match="measured"):
        docs.where(quality.passes(ordered[::-1])).collect()


def plain_winnowing(text):
    """Positions kept by trying every window; hashes are taken one gram at a time."""
    k, w, size = fingerprints.GRAM, fingerprints.WINDOW, 1 << 64

    def gram(part):
        h = sum((ord(c) + 1) * pow(fingerprints.BASE, i, size) for i, c in enumerate(part)) % size
        h = (h ^ h >> 32) * 0xD6E8FEB86659FD93 % size
        return h ^ h >> 32

    hashes = [gram(text[i : i + k]) for i in range(max(1, len(text) - k + 1))]
    windows = [range(i, min(i + w, len(hashes))) for i in range(max(1, len(hashes) - w + 1))]
    kept = sorted({min(window, key=lambda i: (hashes[i], -i)) for window in windows})
    return [((hashes[i] + size // 2) % size - size // 2, i) for i in kept]


def test_fingerprints_match_trying_every_window(spark, texts, monkeypatch):
    rng = random.Random(5)
    texts = [*texts, "ab" * 100, "天地人山水火" * 30, *("".join(rng.choices("ab 天", k=n)) for n in range(20, 260, 7))]
    rows = fingerprints.add_fingerprint(with_ids(spark, texts), out_col="f").collect()
    expected = {i: plain_winnowing(text or "") for i, text in enumerate(texts)}
    assert {r.doc_id: [tuple(x) for x in r.f] for r in rows} == expected
    monkeypatch.setattr(fingerprints, "BLOCK", 16)
    tables = [fingerprints._powers(b, 100) for b in (fingerprints.BASE, pow(fingerprints.BASE, -1, 1 << 64))]
    for i, text in enumerate(texts):
        hashes, places = fingerprints.kept_hashes(text or "", *tables)
        assert list(zip(hashes.tolist(), places.tolist())) == expected[i]


def test_fingerprints_find_every_shared_passage(spark):
    rng = random.Random(6)
    some = lambda letters, n: "".join(rng.choices(letters, k=n))
    rows = []
    for i in range(34):
        for shared, other in (("天地人山水火", "日月木金土石"), ("abcdefgh", "mnopqrst"), ("ab cd ef", "mn op")):
            passage = some(shared, fingerprints.GRAM + fingerprints.WINDOW - 1)
            rows.append((some(other, 17) + passage + some(other, 9), some(other, 17 + i) + passage))
    both = spark.createDataFrame(rows, "a string, b string").select(fingerprints.winnow("a").alias("a"), fingerprints.winnow("b").alias("b"))
    assert all(r.near > 0 for r in both.select(fingerprints.likeness("a", "b").alias("near")).collect())


def test_equal_texts_have_likeness_one(spark, texts):
    rows = fingerprints.add_fingerprint(with_ids(spark, texts), out_col="f")
    assert {r[0] for r in rows.select(fingerprints.likeness("f", "f")).collect()} == {1.0}


def test_token_ids_match_the_tokenizers_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = with_ids(spark, [*texts, "I'll  we've <|endoftext|>x", "aaaa aaaaaaa", " १२३ ՘ a"]).withColumn("ids", F.lit("old"))
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


@pytest.mark.parametrize("grams_per_copy", [ppm.GRAMS_PER_COPY, 2])
def test_scores_match_a_plain_byte_model(spark, monkeypatch, grams_per_copy):
    # With two grams to a copy, every bucket is copied several times.
    monkeypatch.setattr(ppm, "GRAMS_PER_COPY", grams_per_copy)
    rng = random.Random(3)
    train = ["".join(rng.choice("abcd ") for _ in range(rng.randint(0, 40))) for _ in range(30)]
    scored = [*train[:4], "", None, "ABXX ba", "zz"]
    follows = [collections.defaultdict(collections.Counter) for _ in range(6)]
    normal = lambda t: b" ".join((t or "").encode().lower().split())
    framed = lambda t: b"\xfe" * 5 + normal(t) + b"\xff"
    for text in map(framed, train):
        for i in range(5, len(text)):
            for k in range(6):
                follows[k][text[i - k : i]][text[i]] += 1

    def probability(context, symbol):
        ruled_out, p = set(), 1.0
        for k in range(5, -1, -1):
            seen = follows[k].get(context[5 - k :])
            if seen:
                left = sum(n - 0.5 for s, n in seen.items() if s not in ruled_out) + 0.5 * len(seen)
                if symbol in seen:
                    return p * (seen[symbol] - 0.5) / left
                p, ruled_out = p * 0.5 * len(seen) / left, set(seen)
        return p / (257 - len(ruled_out))

    words = collections.Counter(w for t in train for w in [*normal(t).split(), b""])
    total = words.total()
    counts = ppm.corpus_counts(with_ids(spark, train))
    for row in ppm.score(with_ids(spark, scored), counts).collect():
        text, tokens = framed(scored[row.doc_id]), [*normal(scored[row.doc_id]).split(), b""]
        assert row.score == pytest.approx(sum(math.log10(probability(text[i - 5 : i], text[i])) for i in range(5, len(text))))
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in tokens))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in words for w in tokens), total)


def test_rare_continuations_count_in_large_corpora(spark):
    counts = ppm.corpus_counts(with_ids(spark, ["zqxjkv", "ab"]))
    # As if "b" had followed "a" five million times.
    often = F.col("gram").bitwiseAND(F.lit(0xFF)) == ord("b")
    counts = counts.withColumn("n", F.when(often, 5_000_000).otherwise(F.col("n")))
    row = ppm.score(with_ids(spark, ["zqxjkv"]), counts).first()
    # "z" begins one of two texts; the five other bytes and the end alone follow their contexts.
    assert row.score == pytest.approx(math.log10(0.25 * 0.5**6))


def test_targets_share_out_the_excess():
    targets = mixing.fill_targets([100, 100, 1000], [3, 1, 2], 1800, 2)
    assert targets == [200, 200, 1400]
    assert mixing.fill_targets([0, 0], [1, 1], 0, 2) == [0, 0]


def test_mix_takes_what_the_targets_ask(spark):
    rng = random.Random(8)
    rows = [(i, " ".join("w" * rng.randint(1, 60)), rng.choice(["a", "b", None])) for i in range(300)] + [(300, None, "a"), (301, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = mixing.place(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    for source in ("a", "b", None):
        own = [r for r in placed if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
        assert all(r.taken <= 2 * r.size and len(r.positions) * r.size == r.taken for r in own)
    # A position is the share of the mix that comes before it.
    visits = sorted((at, r.size) for r in placed for at in r.positions)
    total, before = sum(size for _, size in visits), 0
    for at, size in visits:
        assert at == pytest.approx(before / total, abs=0.03)
        before += size
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(len(r.positions) for r in placed)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_languages_of_plain_and_mixed_texts(spark):
    rng = random.Random(1)
    speak = lambda sounds, n: " ".join("".join(rng.choices(sounds, k=3)) for _ in range(n))
    one, two = ["ba", "di", "go"], ["ks", "yt", "wz"]
    rows = [(speak(one, 50), "one") for _ in range(20)] + [(speak(two, 50), "two") for _ in range(20)] + [(None, "one"), ("x", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    found = language.identify(with_ids(spark, [speak(one, 30), speak(two, 30), speak(one, 60) + speak(two, 30), "12 ?", None]), model)
    found = {r.doc_id: r for r in found.collect()}
    assert [found[i].lang_pred for i in range(5)] == ["one", "two", "one", "und", "und"]
    assert found[2].lang_shares["two"] == pytest.approx(1 / 3, abs=0.05)


def test_best_passages_are_maximal():
    def plain(scores):
        if not len(scores):
            return []
        sums = [(scores[a:b].sum(), -(b - a), -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        best, _, _, a, b = max(sums)
        if best <= 0:
            return []
        after = [(x + b, y + b) for x, y in plain(scores[b:])]
        return [*plain(scores[:a]), (a, b), *after]

    rng = np.random.default_rng(1)
    for _ in range(300):
        scores = rng.normal(-0.3, 2, rng.integers(0, 15))
        assert [(a, b) for a, b, _ in toxicity.best_passages(scores)] == plain(scores)


def test_best_passages_take_linear_time():
    # Many stretches that never join: each starts from a higher total than the one before.
    scores = np.tile([3.0, -1.0, -1.5], 400_000)
    started = time.perf_counter()
    assert len(toxicity.best_passages(scores[:30])) == 1 and len(toxicity.best_passages(-scores[::-1])) == 400_000
    assert time.perf_counter() - started < 30


def test_toxic_words_are_learnt_by_stem(spark):
    # Made-up insults: every word that starts with "grumf".
    rng = random.Random(9)
    plain = lambda: [rng.choice("abcdefgh") * 4 + rng.choice("xyz") for _ in range(30)]
    rows = [(i, " ".join(plain() + ([f"grumf{rng.choice('aeiou')}"] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scores = {r.doc_id: r.toxicity for r in toxicity.score(with_ids(spark, ["aaaax grumfu", "aaaax bbbby", "", None]), model).collect()}
    assert scores[0] >= 0.5 > max(scores[1], scores[2], scores[3])


def test_toxic_words_are_found_wherever_they_stand(spark):
    # Made-up insults: "grumf" and, as if it were one, the Chinese for "bad egg".
    rng = random.Random(5)
    plain = lambda: [rng.choice("abcdefgh") * 4 + rng.choice("xyz") for _ in range(30)] + ["".join(rng.choices("天地人山水火", k=20))]
    insult = lambda i: [["grumf", "".join(rng.choices("天地人山水火", k=12)) + "坏蛋"][i % 2]] if i % 5 == 0 else []
    rows = [(i, " ".join(plain() + insult(i)), int(i % 5 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    toxic = ["aaaax-grumf", "bbbby/grumf", "aaaax\u2014grumf", "aaaaxbbbbyccccgrumf", "天地人山水火天地人山水坏蛋天地人"]
    found = toxicity.score(with_ids(spark, [*(f"ddddx {word} eeeez" for word in toxic), "aaaax-bbbby 天地人山水火天地"]), model)
    found = found.orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in found] == [True] * len(toxic) + [False]
    assert [{(p.first_word, p.end_word) for p in r.toxic_passages} for r in found[:-1]] == [{(1, 2)}] * len(toxic)


def peak_megabytes(rows):
    tracemalloc.start()
    for _ in rows:
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak / 1e6


def made_up_texts(megabytes, word):
    letters = np.random.default_rng(3).integers(97, 123, megabytes * 1_000_000, np.uint8)
    letters[::word] = 32
    return [letters[i : i + 20_000].tobytes() for i in range(0, len(letters), 20_000)]


def test_counting_a_large_batch_holds_a_part_of_it():
    batch = pa.RecordBatch.from_arrays([pa.array(made_up_texts(30, 500), pa.binary())], ["text"])
    assert peak_megabytes(ppm.count_batches([batch])) < 1000


def test_counts_of_many_batches_are_added_up_within_a_task():
    batches = [pa.RecordBatch.from_arrays([pa.array([b"Ab ab"], pa.binary())], ["text"])] * 5
    rows = [tuple(row.values()) for rows in ppm.count_batches(batches) for row in rows.to_pylist()]
    assert {(w, n) for w, _, n in rows if w is not None} == {(b"ab", 10), (b"", 5)}
    assert len(rows) == len({row[:2] for row in rows}) and sum(n for w, _, n in rows if w is None) == 5 * 6


def test_encoding_a_large_batch_holds_a_part_of_it():
    vocabulary = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = pa.array([t.decode() for t in made_up_texts(9, 8)])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    assert peak_megabytes(bpe.encode_batches([batch], 0, vocabulary, ["text", "ids"])) < 500
