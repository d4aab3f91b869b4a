"""Text classifier that adds up one lookup table per measure, and one per pair of measures that act together.

Each measure of a text (word count, share of capitals, repeated words, ...) falls into
a bin, and each bin has a log-odds value. The values are learnt by cyclic boosting: the
measures take turns, and each turn fits a tree with two cuts to what the others leave
unexplained and adds a small part of it to the measure's table. The pairs that explain
most of the remainder then take turns likewise, with a cut in either measure. What the
model does with a text can be read off its tables.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcegauge.functions.shipping import ship_by_value
from sourcegauge.llm.batches import in_parts

ship_by_value(__name__)

# Shares of a text's bytes. The last class is all characters beyond ASCII.
BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small letters": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "line ends": b"\n",
    "stops": b".,;:",
    "shouts": b"!?",
    "quotes and brackets": b"\"'()[]{}",
    "symbols": b"#$%&*+/<=>@\\^_`|~",
    "other characters": bytes(range(128, 256)),
}
WORD_MEASURES = ("words", "bytes per word", "distinct words", "doubled words", "distinct word pairs", "repeated lines")
MEASURES = (*BYTE_CLASSES, *WORD_MEASURES)
IN_CLASS = np.array([[byte in chars for chars in BYTE_CLASSES.values()] for byte in range(256)], float)

BINS = 64
PAIR_BINS = 16


def measures(text: bytes) -> np.ndarray:
    """All ``MEASURES`` of one UTF-8 text; those of an empty text are 0."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), [line for line in text.split(b"\n") if line]
    n, pairs = max(1, len(words)), max(1, len(words) - 1)
    repeated = 1 - len(set(lines)) / len(lines) if lines else 0.0
    of_words = (
        np.log1p(len(words)), sum(map(len, words)) / n, len(set(words)) / n,
        sum(map(eq, words, words[1:])) / pairs, len(set(zip(words, words[1:]))) / pairs, repeated,
    )
    return np.append(counts @ IN_CLASS / max(1, len(text)), of_words)


def _gain(gradient: np.ndarray, weight: np.ndarray, calm: float) -> np.ndarray:
    return gradient**2 / (weight + calm)


def best_cut(gradient: np.ndarray, weight: np.ndarray, calm: float) -> tuple[float, int]:
    """Gain and place of the best cut through a row of bins, given the sums of each."""
    left, below = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    if not len(left):
        return 0.0, 0
    gains = _gain(left, below, calm) + _gain(gradient.sum() - left, weight.sum() - below, calm) - _gain(gradient.sum(), weight.sum(), calm)
    at = int(gains.argmax())
    return float(gains[at]), at + 1


def tree_values(gradient: np.ndarray, weight: np.ndarray, calm: float) -> np.ndarray:
    """Value per bin of a tree with up to two cuts through the bins."""
    _, cut = best_cut(gradient, weight, calm)
    sides = [(0, cut), (cut, len(gradient))]
    gains = [best_cut(gradient[a:b], weight[a:b], calm) for a, b in sides]
    side = int(gains[1][0] > gains[0][0])
    cuts = sorted({0, cut, sides[side][0] + gains[side][1], len(gradient)})
    values = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        values[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + calm)
    return values


def quarters(gradient: np.ndarray, weight: np.ndarray, calm: float) -> tuple[float, np.ndarray]:
    """Gain and value per cell of the best cut in both directions through a square of bins."""
    g, w = (np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (gradient, weight))

    def parts(s):
        low, left, whole = s[1:-1, 1:-1], s[1:-1, -1:], s[-1:, 1:-1]
        return np.stack([low, left - low, whole - low, s[-1, -1] - left - whole + low])

    gp, wp = parts(g), parts(w)
    gains = _gain(gp, wp, calm).sum(0)
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    of_quarter = gp[:, i, j] / (wp[:, i, j] + calm)
    values = np.empty_like(gradient)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = of_quarter
    return float(gains[i, j]), values


def bins_of(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(edges, x.T, strict=True)], 1)


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, n_pairs: int = 10, calm: float = 5.0) -> dict:
    """Model of labels ``y`` (0 or 1) by measures ``x``, one row per text.

    Measures are cut into bins at their quantiles. ``calm`` pulls the values of bins with
    few texts towards 0. If all labels are equal, the model is one constant.
    """
    base = (y.sum() + 0.5) / (len(y) + 1)
    model = {"start": float(np.log(base / (1 - base))), "edges": [], "tables": [], "pairs": []}
    if len(np.unique(y)) < 2:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    # Pairs use every few of the edges.
    coarse = [e[:: max(1, -(-len(e) // (PAIR_BINS - 1)))] for e in edges]
    bins, wide = bins_of(x, edges), bins_of(x, coarse)
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(y), model["start"])

    def left_over():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for column, table in zip(bins.T, tables, strict=True):
            values = rate * tree_values(*(np.bincount(column, s, len(table)) for s in left_over()), calm)
            table += values
            total += values[column]

    cells = {(i, j): wide[:, i] * PAIR_BINS + wide[:, j] for i in range(x.shape[1]) for j in range(i)}
    square = lambda cell: (np.bincount(cell, s, PAIR_BINS**2).reshape(PAIR_BINS, -1) for s in left_over())
    gains = {pair: quarters(*square(cell), calm)[0] for pair, cell in cells.items()}
    chosen = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]}
    for _ in range(rounds // 3):
        for pair, table in chosen.items():
            values = rate * quarters(*square(cells[pair]), calm)[1]
            table += values
            total += values.ravel()[cells[pair]]
    pairs = [(i, j, table) for (i, j), table in chosen.items()]
    return model | {"edges": edges, "coarse": coarse, "tables": tables, "pairs": pairs}


def probabilities(x: np.ndarray, model: dict) -> np.ndarray:
    total = np.full(len(x), model["start"])
    if model["tables"]:
        for column, table in zip(bins_of(x, model["edges"]).T, model["tables"], strict=True):
            total += table[column]
        wide = bins_of(x, model["coarse"])
        for i, j, table in model["pairs"]:
            total += table[wide[:, i], wide[:, j]]
    return 1 / (1 + np.exp(-total))


def measured(docs: DataFrame, text_col: str, then, added: dict[str, str]) -> DataFrame:
    """``docs`` without its text, with the columns that ``then`` makes of the measures of each batch."""
    others = docs.drop(text_col, *added)
    schema = others.selectExpr("*", *(f"cast(null as {kind}) `{name}`" for name, kind in added.items())).schema
    rows = docs.select(*others.columns, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("__text"))
    at = len(others.columns)

    def run(batches):
        for batch in in_parts(batches, at):
            if batch.num_rows:
                x = np.stack([measures(text.as_py()) for text in batch.column(at)])
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], then(x)], schema.names)

    return rows.mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 20_000, **settings) -> dict:
    """Model of ``labels`` (``id_col`` and a ``label_col`` of 0 or 1) by the texts of ``docs``.

    It learns from at most ``max_rows`` labelled documents, chosen by a hash of their id, and
    only their measures reach the driver. An id labelled twice counts as 1 if either is.
    ``settings`` go to ``fit``.
    """
    known = labels.dropna(subset=[id_col, label_col]).groupBy(id_col).agg((F.max(label_col) > 0).cast("int").alias("__label"))
    sample = F.broadcast(known.orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    rows = docs.select(id_col, text_col).join(sample, id_col).select("__label", text_col)
    packed = measured(rows, text_col, lambda x: pa.array(x.tolist(), pa.list_(pa.float64())), {"measures": "array<double>"}).toArrow()
    x = np.array(packed.column("measures").to_pylist(), float).reshape(-1, len(MEASURES))
    y = packed.column("__label").to_numpy().astype(float)
    # A fixed order makes reruns agree to the last digit.
    order = np.lexsort((*x.T, y))
    return fit(x[order], y[order], **settings)


def score(docs: DataFrame, model: dict, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` without its text and with ``score_col``, the probability of label 1.

    A null text counts as empty. An existing column of the score's name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return measured(docs, text_col, lambda x: pa.array(probabilities(x, shared.value)), {score_col: "double"})
