"""Toxic passages in documents, and a toxicity score per document.

Word parts get the log-odds of appearing in toxic rather than clean documents. A
part begins at each run of letters, so also behind a hyphen or slash, and at each
character of scripts without spaces; long runs are read from each of their characters
on. No character is left unread.
A passage is a stretch of parts whose summed log-odds no shorter or longer stretch
around it exceeds; all such stretches of a text are found in one linear scan.
The best score that chance gives in ``n`` parts follows an extreme-value law,
fitted to clean documents, so passages of long and short texts can be compared
and added up.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcegauge.functions.shipping import shared as shipped
from sourcegauge.functions.shipping import ship_by_value
from sourcegauge.session import materialise

ship_by_value(__name__)

PREFIXES = range(10, 2, -1)
# A passage is significant when chance gives one as good in fewer than one text in 20.
SIGNIFICANT = 3.0
MOST_EVIDENCE = 30.0
EDGES = ".,;:!?\"'()[]{}<>|*#"
# Punctuation and symbols that words can be joined by. Accents and vowel signs are not among them.
JOINTS = r"\x00-/:-@\[-`{-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2010-\u206f\u2e00-\u2e7f\u3000-\u3004\u3008-\u303f\uff00-\uff0f\uff1a-\uff20"
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"\u0e00-\u109f\u1780-\u17ff\u3005\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
UNSPACED_PREFIXES = range(4, 0, -1)
PART = re.compile(f"([{UNSPACED}])|^.|(?<=[{JOINTS}{UNSPACED}])[^{JOINTS}]", re.DOTALL)
LONG_RUN = re.compile(f"[^{JOINTS}{UNSPACED}]{{{PREFIXES[0] + 1},}}")


@dataclass
class ToxicityModel:
    """Log-odds by prefix, the drift taken off each part, the extreme-value law of
    clean texts (``P(best >= s) = 1 - exp(-rate * parts * exp(-scale * s))``) and
    the logistic curve from evidence to probability."""

    log_odds: dict[str, float]
    drift: float = 1.0
    scale: float = 1.0
    rate: float = 1.0
    offset: float = -2.0
    slope: float = 1.0


def parts_of(word: str) -> list[list[list[str]]]:
    """The parts of a white-space separated word in order, each as its readings.

    A reading is a list of prefixes from the longest down. Long runs of letters can be
    read from each of their characters on, other parts from their first only. A reading
    reaches over joints, so that words spelt with symbols are known too. One shorter than
    the shortest prefix is filled up with spaces.
    """
    word = word.strip(EDGES)
    starts = {m.start(): ((m.start(),), UNSPACED_PREFIXES if m[1] else PREFIXES) for m in PART.finditer(word)}
    for run in LONG_RUN.finditer(word):
        starts[run.start()] = range(run.start(), run.end() - PREFIXES[-1] + 1), PREFIXES
    parts = [[(word[i : i + lengths[0]].ljust(lengths[-1]), lengths) for i in own] for _, (own, lengths) in sorted(starts.items())]
    return [[[text[:n] for n in lengths if n <= len(text)] for text, lengths in part] for part in parts] or [[[]]]


class WordScores(dict):
    """Scores of the parts of each word of one batch, worked out once.

    A reading scores by its longest known prefix and a part by its most toxic reading,
    less the drift, so that long words pay it no more often than short ones.
    """

    def __init__(self, model: ToxicityModel):
        self.log_odds, self.drift = model.log_odds, model.drift

    def __missing__(self, word: str) -> list[float]:
        known = self.log_odds
        best = lambda readings: max(next((known[s] for s in reading if s in known), 0.0) for reading in readings)
        self[word] = scores = [best(readings) - self.drift for readings in parts_of(word)]
        return scores


def best_passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring stretches as (first, end, score), in one scan.

    Each stretch begins and ends with a positive score and cannot be extended or
    split to score more; stretches never overlap. Equal alternatives keep the
    shorter stretch.
    """
    totals = np.cumsum(scores)
    # First, end, total before, total after, and the place of the nearest earlier stretch
    # that starts from a lower total. Those between can never join a later one.
    found: list[list[float]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        after = float(totals[i])
        current, j = [i, i + 1, after - float(scores[i]), after], len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= current[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= current[3]:
                break
            first, _, before, _, earlier = found[j]
            current = [first, current[1], before, current[3]]
            del found[j:]
            j = earlier
        found.append([*current, j])
    return [(int(a), int(b), after - before) for a, b, before, after, _ in found]


def passages_of(text: str, words: WordScores) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of word parts and the maximal scoring stretches of ``text``, as ranges of words.

    A word that repeats the one before it adds nothing to a stretch.
    """
    tokens = text.lower().split()
    found = [words[token] for token in tokens]
    scores = np.fromiter(chain.from_iterable(found), np.float64)
    word_of = np.repeat(np.arange(len(tokens)), np.fromiter(map(len, found), np.int64, len(tokens)))
    for i in np.flatnonzero(scores > 0).tolist():
        word = word_of[i]
        if word and tokens[word] == tokens[word - 1]:
            scores[i] = -words.drift
    return len(scores), [(int(word_of[a]), int(word_of[b - 1]) + 1, score) for a, b, score in best_passages(scores)]


def evidence(n_parts: int, passages: list[tuple[int, int, float]], model: ToxicityModel) -> tuple[float, list]:
    """Minus the log-probability that a clean text has such passages, and the significant ones.

    The best passage counts with its own probability; each further passage adds
    what its score exceeds the level that chance reaches in a text of this length.
    """
    if not passages:
        return 0.0, []
    chance = np.log(model.rate * n_parts)
    excess = sorted((model.scale * score - chance for _, _, score in passages), reverse=True)
    best = -np.log(-np.expm1(-np.exp(-min(excess[0], 600.0))))
    significant = [p for p in passages if model.scale * p[2] - chance > SIGNIFICANT]
    return float(best + sum(x for x in excess[1:] if x > SIGNIFICANT)), significant


def label_sample(labels: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids, chosen by a hash of the id."""
    known = labels.dropna(subset=[id_col, "toxic"]).groupBy(id_col).agg(F.max("toxic").cast("int").alias("toxic"))
    return known.orderBy(F.xxhash64(id_col), id_col).limit(max_rows)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    max_rows: int = 20_000,
    min_docs: int = 5,
    prior_docs: float = 5.0,
) -> ToxicityModel:
    """Model from the texts of ``docs`` that ``labels`` (``id_col``, 0/1 ``toxic``) covers.

    ``max_rows`` bounds the labelled documents that are learnt from, and so the
    size of the model and of all that reaches the driver. A prefix's toxic share
    has a Dirichlet prior worth ``prior_docs`` documents, centred on the share of
    the prefix one character shorter. Prefixes in fewer than ``min_docs`` documents
    are left to that shorter one. A quarter of the sample is kept for calibration.
    """
    sample = F.broadcast(label_sample(labels, id_col, max_rows))
    known = docs.where(F.col("text").isNotNull()).select(id_col, "text").join(sample, id_col)
    kept_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    known = materialise(known.select("text", "toxic", kept_out.alias("kept_out")), "toxicity-sample")

    def count(batches):
        counts: dict[str, list[int]] = {"": [0, 0]}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = set(text.as_py().lower().split())
                for stem in {"", *(stem for word in words for part in parts_of(word) for reading in part for stem in reading)}:
                    counts.setdefault(stem, [0, 0])[toxic > 0] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts)), pa.array([c for c, _ in counts.values()]), pa.array([t for _, t in counts.values()])],
            ["stem", "clean", "toxic"],
        )

    counts = (
        known.where("not kept_out")
        .select("text", "toxic")
        .mapInArrow(count, "stem string, clean bigint, toxic bigint")
        .groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("clean") + F.col("toxic") >= min_docs) | (F.col("stem") == ""))
        .toArrow()
        .to_pylist()
    )
    counts.sort(key=lambda row: len(row["stem"]))
    if not counts or not counts[0]["toxic"] or not counts[0]["clean"]:
        # No labels, or one class only: nothing tells toxic from clean.
        return ToxicityModel({}, slope=0.0)
    base = counts[0]["toxic"] / (counts[0]["clean"] + counts[0]["toxic"])
    share = {"": base}
    for row in counts[1:]:
        prior = share.get(row["stem"][:-1], base)
        share[row["stem"]] = (row["toxic"] + prior_docs * prior) / (row["clean"] + row["toxic"] + prior_docs)
    logit = lambda p: float(np.log(p / (1 - p)))
    return calibrated({stem: logit(p) - logit(base) for stem, p in share.items() if stem}, known)


def calibrated(log_odds: dict[str, float], known: DataFrame) -> ToxicityModel:
    """Model with the extreme-value law of the clean documents kept out of the
    counts, and a logistic curve fitted to all that were kept out."""
    model = ToxicityModel(log_odds)
    shared = shipped(known.sparkSession, model)

    def run(batches):
        model = shared()
        for batch in batches:
            words = WordScores(model)
            found = [passages_of(text.as_py(), words) for text in batch.column(0)]
            n = pa.array([n for n, _ in found], pa.int64())
            scores = pa.array([[s for _, _, s in own] for _, own in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([n, scores, batch.column(1)], ["n", "scores", "toxic"])

    rows = known.where("kept_out").select("text", "toxic").mapInArrow(run, "n bigint, scores array<double>, toxic int")
    rows = rows.where("n > 0").toArrow().to_pylist()
    clean = [(r["n"], max(r["scores"])) for r in rows if not r["toxic"] and r["scores"]]
    if clean:
        n, best = np.array(clean, float).T
        silent = sum(r["n"] for r in rows if not r["toxic"] and not r["scores"])
        # Likeliest scale of the law; the rate follows from it.
        scales = np.linspace(0.2, 5, 97)
        exposure = np.array([n @ np.exp(-scale * best) for scale in scales]) + silent
        likelihood = len(n) * np.log(scales / exposure) - scales * best.sum()
        model.scale = float(scales[likelihood.argmax()])
        model.rate = float(len(n) / exposure[likelihood.argmax()])
    x = np.array([evidence(r["n"], [(0, 0, s) for s in r["scores"]], model)[0] for r in rows])
    x, y = np.minimum(x, MOST_EVIDENCE), np.array([r["toxic"] > 0 for r in rows], float)
    design, beta = np.stack([np.ones_like(x), x], 1), np.array([model.offset, model.slope])
    for _ in range(100):  # Newton steps with a weak pull towards zero
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (y - p) - 0.1 * beta
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gradient)
        beta = beta + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    model.offset, model.slope = float(beta[0]), max(0.0, float(beta[1]))
    return model


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages``.

    A passage has its first word, the word after its last, and its score. A null,
    empty or blank text scores as one without toxic words. Existing columns of
    these names are replaced.
    """
    kept = docs.drop("toxicity", "toxic_passages")
    passage = "array<struct<first_word:int,end_word:int,score:double>>"
    schema = kept.selectExpr("*", "cast(null as double) toxicity", f"cast(null as {passage}) toxic_passages").schema
    at = kept.columns.index(text_col)
    shared = shipped(docs.sparkSession, model)
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("score", pa.float64())]))

    def run(batches):
        model = shared()
        for batch in batches:
            words = WordScores(model)
            found = [evidence(*passages_of(text.as_py() or "", words), model) for text in batch.column(at)]
            x = np.minimum([e for e, _ in found], MOST_EVIDENCE)
            passages = [[dict(zip(("first_word", "end_word", "score"), p, strict=True)) for p in own] for _, own in found]
            columns = [pa.array(1 / (1 + np.exp(-(model.offset + model.slope * x)))), pa.array(passages, kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema.names)

    return kept.mapInArrow(run, schema)
