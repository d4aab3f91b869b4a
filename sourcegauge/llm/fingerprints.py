"""Document fingerprints by winnowing.

Every ``GRAM`` consecutive characters are hashed by a rolling polynomial, and of every
``WINDOW`` consecutive hashes the smallest is kept, the rightmost if several are. Two
texts that share a passage of ``GRAM + WINDOW - 1`` characters or more therefore share a
kept hash, wherever the passage lies and whatever its script. Each hash is kept with its
position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sourcegauge.functions.shipping import ship_by_value

ship_by_value(__name__)

GRAM = 24
WINDOW = 27
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
BLOCK = 1 << 18
KEPT = T.ArrayType(T.StructType([T.StructField("hash", T.LongType()), T.StructField("position", T.LongType())]))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def gram_hashes(codes: np.ndarray, powers: np.ndarray, inverses: np.ndarray) -> np.ndarray:
    """Hashes of every ``GRAM`` consecutive code points, or of all if there are fewer.

    A gram's polynomial is the difference of two running sums, brought to the same power.
    """
    n = len(codes)
    width = min(GRAM, n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[:n], out=sums[1:])
    hashes = (sums[width:] - sums[: n + 1 - width]) * inverses[: n + 1 - width]
    # Low bits of a product depend on low bits only, so high ones are mixed in.
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def window_minima(hashes: np.ndarray) -> np.ndarray:
    """Places of the smallest hash of every ``WINDOW`` consecutive ones, the rightmost of equals, each once."""
    least, at = hashes, np.arange(len(hashes))
    span, width = 1, min(WINDOW, len(hashes))
    while span < width:
        # Two overlapping windows of ``span`` make one that is up to twice as wide.
        step = min(span, width - span)
        later = least[step:] <= least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        span += step
    return at[np.r_[True, at[1:] != at[:-1]]]


def kept_hashes(text: str, powers: np.ndarray, inverses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a whole text and their positions, worked out ``BLOCK`` windows at a time."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes, places = [], []
    for start in range(0, max(1, len(codes) - GRAM - WINDOW + 2), BLOCK):
        own = gram_hashes(codes[start : start + BLOCK + GRAM + WINDOW - 2], powers, inverses)
        at = window_minima(own)
        # Neighbouring blocks may both keep the hash where they meet.
        at = at[at + start > places[-1][-1]] if places else at
        if len(at):
            hashes.append(own[at].view(np.int64))
            places.append(at + start)
    return np.concatenate(hashes), np.concatenate(places)


@F.arrow_udf(KEPT)
def _winnow(texts: pa.Array) -> pa.Array:
    longest = BLOCK + GRAM + WINDOW
    powers, inverses = _powers(BASE, longest), _powers(pow(BASE, -1, 1 << 64), longest)
    found = [kept_hashes(text.as_py() or "", powers, inverses) for text in texts]
    ends = np.cumsum([0] + [len(h) for h, _ in found])
    flat = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1)]
    kept = pa.StructArray.from_arrays([pa.array(flat[0], pa.int64()), pa.array(flat[1], pa.int64())], ["hash", "position"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), kept)


def winnow(text_col: str) -> Column:
    """``array<struct<hash: bigint, position: bigint>>``: the kept hashes of a whole text in order.

    Positions count characters from 0. A text of fewer characters than ``GRAM`` is one
    gram; one that is null or empty has the hash of no character.
    """
    return _winnow(F.col(text_col))


def digest(fingerprint: str) -> Column:
    """Short name of a fingerprint column: equal for equal fingerprints."""
    return F.sha2(F.array_join(F.col(f"{fingerprint}.hash").cast("array<string>"), ","), 256)


def likeness(a: str, b: str) -> Column:
    """Share of the distinct hashes of two fingerprint columns that both have, from 0 to 1."""
    both = F.size(F.array_intersect(f"{a}.hash", f"{b}.hash"))
    distinct = F.size(F.array_distinct(f"{a}.hash")) + F.size(F.array_distinct(f"{b}.hash")) - both
    return both / distinct


def add_fingerprint(docs: DataFrame, text_col: str = "text", out_col: str = "winnowed") -> DataFrame:
    """``docs`` with the fingerprint of ``text_col`` in ``out_col``, replacing a column of that name."""
    return docs.withColumn(out_col, winnow(text_col))
