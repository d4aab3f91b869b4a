"""Language identification for texts that may mix languages.

Each language has a distribution over hashed character trigrams. A document is
taken as a mixture of such distributions: expectation-maximisation estimates
its proportions, and the set of languages grows only while another one raises
the likelihood by more than a penalty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcegauge.functions.shipping import ship_by_value, shared

ship_by_value(__name__)

BUCKETS = 1 << 16
CHARS_AT_ONCE = 1 << 20
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """Languages in order and the probability of each trigram bucket in each (buckets x languages)."""

    languages: list[str]
    share: np.ndarray


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed trigrams of a whole lower-cased text, with their counts."""
    counts = None
    for start in range(0, len(text), CHARS_AT_ONCE):
        part = text[start : start + CHARS_AT_ONCE + 2].lower()
        # The text's own ends are padded, not those of its parts.
        padded = " " * (start == 0) + part + " " * (start + CHARS_AT_ONCE + 2 >= len(text))
        codes = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32)
        keys = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)) >> 16
        if len(text) > CHARS_AT_ONCE:
            counts = np.bincount(keys, minlength=BUCKETS) + (0 if counts is None else counts)
        else:
            ordered = np.sort(keys.astype(np.uint16), kind="stable")
            first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            return ordered[first], np.diff(first, append=len(ordered))
    if counts is None:
        return np.zeros(0, np.uint16), np.zeros(0, np.int64)
    return np.flatnonzero(counts), counts[counts > 0]


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.1) -> LanguageModel:
    """Model of every language named in ``labelled``, from all of its texts.

    Rows with a null text or language teach nothing. Counts are summed by Spark;
    the driver receives at most ``BUCKETS`` numbers per language.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(lang_col, text_col)

    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                grams, n = trigrams(text.as_py())
                counts.setdefault(lang, np.zeros(BUCKETS, np.int64))[grams] += n
        for lang, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen)), pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["lang", "bucket", "n"]
            )

    summed = rows.mapInArrow(run, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = summed.toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    number = {lang: i for i, lang in enumerate(languages)}
    counts = np.full((BUCKETS, len(languages)), smoothing)
    column = np.array([number[lang] for lang in table.column("lang").to_pylist()], np.int64)
    counts[table.column("bucket").to_numpy(), column] += table.column("n").to_numpy()
    return LanguageModel(languages, counts / counts.sum(0))


def mixture(share: np.ndarray, n: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Proportions of the distributions in ``share`` that explain counts ``n`` best, and the log-likelihood."""
    weights = np.full(share.shape[1], 1 / share.shape[1])
    total = n.sum()
    for _ in range(rounds):
        explained = share @ weights
        updated = weights * ((n / explained) @ share) / total
        done = np.abs(updated - weights).max() < 1e-3
        weights = updated
        if done:
            break
    return weights, float(n @ np.log(share @ weights))


def infer(text: str, model: LanguageModel, penalty: float = 4.0) -> dict[str, float]:
    """Languages of ``text`` with their proportions, the largest first.

    Starts from the single likeliest language and adds the next one by full-mixture
    proportion while the log-likelihood gains more than ``penalty * log(trigrams)``.
    """
    if not model.languages or not LETTER.search(text):
        return {}
    grams, n = trigrams(text)
    share = model.share[grams]
    alone = n @ np.log(share)
    chosen, best, weights = [int(alone.argmax())], float(alone.max()), np.ones(1)
    if len(model.languages) > 1:
        proportions, ceiling = mixture(share, n)
        cost = penalty * np.log(n.sum() + 1)
        for candidate in np.argsort(-proportions):
            if ceiling - best <= cost:
                break
            if candidate in chosen:
                continue
            tried, reached = mixture(share[:, [*chosen, candidate]], n)
            if reached - best <= cost:
                break
            chosen, best, weights = [*chosen, int(candidate)], reached, tried
    order = np.argsort(-weights, kind="stable")
    return {model.languages[chosen[i]]: float(weights[i]) for i in order}


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_shares`` (map of language to proportion).

    ``lang_pred`` is the language with the largest proportion and ``score`` that
    proportion. A text that is null or has no letter is ``und`` with score 0 and
    no shares. Existing columns of these names are replaced.
    """
    kept = docs.drop("lang_pred", "score", "lang_shares")
    schema = kept.selectExpr(
        "*", "cast(null as string) lang_pred", "cast(null as double) score", "cast(null as map<string,double>) lang_shares"
    ).schema
    at = kept.columns.index(text_col)
    shipped = shared(docs.sparkSession, model)

    def run(batches):
        model = shipped()
        for batch in batches:
            found = [infer(text.as_py() or "", model) for text in batch.column(at)]
            top = [next(iter(shares.items()), (UNDETERMINED, 0.0)) for shares in found]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([lang for lang, _ in top], pa.string()),
                    pa.array([min(1.0, share) for _, share in top], pa.float64()),
                    pa.array([list(shares.items()) for shares in found], pa.map_(pa.string(), pa.float64())),
                ],
                schema.names,
            )

    return kept.mapInArrow(run, schema)
