"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

A task collects the distinct text units of a batch of documents, lays their
bytes out as one long row of symbols and indexes every pair that has a merge
rule by all its positions. Merge rules are then applied in ascending rank, each
to all of its positions at once, and only the pairs beside a merge are looked
up again. So a rule costs one pass over its own positions however many
documents hold them.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sourcegauge.functions.shipping import ship_by_value
from sourcegauge.llm.batches import in_parts

ship_by_value(__name__)

# Encoding takes some thirty times the memory of its text.
BYTES_AT_ONCE = 3 << 20

# A word piece never spans the start of a space that a non-space follows, so a
# text can be cut there and equal units can share one encoding.
UNIT_START = re.compile(r"(?= \S)")
SPACE_IN_UNIT = re.compile(r" (?=\s|\Z)")
# The word pieces of byte-level BPE: contractions, then runs of letters, digits
# or other characters with one leading space, then white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Beyond these scripts, Unicode versions differ on what is a letter; there the
# vocabulary file's own splitter decides.
OTHER_SCRIPT = re.compile("[^\0-\u0557]")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge rules, token bytes and special tokens of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, symbols = spec["model"]["vocab"], byte_symbols()
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pieces = Tokenizer.from_file(path).pre_tokenizer
        self.byte_of = symbols
        self.byte_ids = np.zeros(256, np.int32)
        for symbol, byte in symbols.items():
            self.byte_ids[byte] = ids[symbol]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.token_bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.token_bytes[i] = bytes(symbols[c] for c in token) if token not in self.special else b""
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge rule, -1 where it has none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)


@functools.lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class PairIndex:
    """Positions of every mergeable pair in one row of symbols, by merge rank."""

    def __init__(self) -> None:
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []

    def add(self, at: np.ndarray, ranks: np.ndarray) -> None:
        known = ranks >= 0
        at, ranks = at[known], ranks[known]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for rank, start, end in zip(ranks[[0, *cuts]].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(at)], strict=True):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(at[start:end])

    def lowest(self) -> tuple[int, np.ndarray]:
        """The lowest rank that has positions, with these in order and once each."""
        rank = heapq.heappop(self.active)
        at = np.sort(np.concatenate(self.positions.pop(rank)))
        return rank, at[np.concatenate([[True], at[1:] != at[:-1]])]


def _every_other(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in a run of one symbol, those a left-to-right merge takes."""
    if len(at) < 2:
        return at
    run_starts = np.concatenate([[True], following[at[:-1]] != at[1:]])
    step = np.arange(len(at))
    return at[(step - np.maximum.accumulate(np.where(run_starts, step, 0))) % 2 == 0]


def merge_pieces(text: bytes, starts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of ``text``, whose word pieces begin at ``starts``, and the byte at which each begins."""
    symbols = vocabulary.byte_ids[np.frombuffer(text, np.uint8)]
    size = len(symbols)
    begins = np.zeros(size + 1, bool)
    begins[starts] = begins[size] = True
    # One spare position at the end stands for "no neighbour".
    symbols = np.append(symbols, np.int32(-1))
    following, before = np.arange(1, size + 2, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
    following[:size][begins[1:]] = following[size] = size
    before[begins] = size
    index = PairIndex()
    first = np.flatnonzero(following[:size] != size)
    index.add(first, vocabulary.ranks(symbols[first], symbols[first + 1]))
    left, right = vocabulary.pair_keys >> 32, vocabulary.pair_keys & 0xFFFFFFFF
    by_rank = np.empty(len(left), np.int64)
    by_rank[vocabulary.pair_ranks] = np.arange(len(left))
    while index.active:
        rank, at = index.lowest()
        a, b = left[by_rank[rank]], right[by_rank[rank]]
        at = at[(symbols[at] == a) & (symbols[following[at]] == b)]
        if a == b:
            at = _every_other(at, following)
        if not len(at):
            continue
        gone = following[at]
        after = following[gone]
        symbols[at], symbols[gone] = vocabulary.merged[rank], -1
        following[at] = after
        before[after] = at
        before[size] = size
        previous = before[at]
        lefts, rights = previous[previous != size], at[after != size]
        touched = np.concatenate([lefts, rights])
        index.add(touched, vocabulary.ranks(symbols[touched], symbols[following[touched]]))
    kept = np.flatnonzero(symbols[:size] >= 0)
    return symbols[kept], kept


def units_of(text: str) -> list[str]:
    """Parts of ``text`` that are encoded on their own; joined, they give it back."""
    if SPACE_IN_UNIT.search(text):
        return UNIT_START.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + part for part in rest]]


class Numbering(dict):
    """Numbers distinct keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def encode_units(units: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of ``units``, end to end, and where those of each unit begin (and the last end)."""
    plain = [bool(u[:1] == " " and u[1:] and not OTHER_SCRIPT.search(u)) for u in units]
    order = np.argsort(~np.array(plain, bool), kind="stable")
    joined = "".join([u for u, p in zip(units, plain, strict=True) if p])
    lengths = list(map(len, PIECES.findall(joined)))
    alone = [u for u, p in zip(units, plain, strict=True) if not p]
    for unit in alone:
        if unit in vocabulary.special:
            lengths.append(len(unit))
        elif OTHER_SCRIPT.search(unit):
            lengths += [b - a for _, (a, b) in vocabulary.pieces.pre_tokenize_str(unit)]
        else:
            lengths += map(len, PIECES.findall(unit))
    text = (joined + "".join(alone)).encode()
    data = np.frombuffer(text, np.uint8)
    char_at = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ids, begin = merge_pieces(text, char_at[np.cumsum([0, *lengths])[:-1]], vocabulary)
    unit_bytes = char_at[np.cumsum([0, *(len(units[i]) for i in order)])]
    bounds = np.searchsorted(begin, unit_bytes)
    counts = np.diff(bounds)
    starts = np.empty(len(units), np.int64)
    ends = np.empty(len(units), np.int64)
    starts[order], ends[order] = bounds[:-1], bounds[:-1] + counts
    for content, token in vocabulary.special.items():
        if content in alone:
            at = units.index(content)
            ids[starts[at]], ends[at] = token, starts[at] + 1
    return ids, np.stack([starts, ends])


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``texts``, end to end, and the number of ids of each."""
    numbers, wanted, per_text = Numbering(), [], []
    for text in texts:
        sections = [text]
        if any(content in text for content in vocabulary.special):
            sections = vocabulary.split_special.split(text)
        own = [np.fromiter(map(numbers.__getitem__, units_of(s)), np.int32) for s in sections if s]
        wanted += own
        per_text.append(sum(map(len, own)))
    if not numbers:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    ids, (starts, ends) = encode_units(list(numbers), vocabulary)
    units = np.concatenate(wanted)
    counts = (ends - starts)[units]
    stops = np.cumsum(counts)
    gathered = ids[np.repeat(starts[units] - (stops - counts), counts) + np.arange(stops[-1])]
    text_stops = np.append(0, stops)[np.cumsum(per_text)]
    return gathered, np.diff(text_stops, prepend=0)


def encode_batches(batches: Iterable[pa.RecordBatch], at: int, vocabulary: Vocabulary, names: list[str]) -> Iterator[pa.RecordBatch]:
    """``batches`` with the token ids of the texts in column ``at`` as a last column."""
    for batch in in_parts(batches, at, BYTES_AT_ONCE):
        ids, counts = encode_texts([t or "" for t in batch.column(at).to_pylist()], vocabulary)
        offsets = np.append(0, np.cumsum(counts))
        column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
        yield pa.RecordBatch.from_arrays([*batch.columns, column], names)


def encode(docs: DataFrame, vocabulary_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of its whole text in ``ids_col`` (array of int).

    A null or empty text has no ids. Special tokens written out in a text become
    their own ids. An existing column named ``ids_col`` is replaced. The
    vocabulary file is read by the tasks, so it must be at the same path on
    every executor.
    """
    kept = docs.drop(ids_col)
    schema = kept.withColumn(ids_col, F.lit(None).cast("array<int>")).schema
    at = kept.columns.index(text_col)

    def run(batches):
        return encode_batches(batches, at, load_vocabulary(vocabulary_path), schema.names)

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary_path: str, ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its token ids stand for in ``decoded_col``.

    Bytes that are no valid UTF-8 become U+FFFD; null ids give an empty text.
    """
    kept = encoded.drop(decoded_col)
    schema = kept.withColumn(decoded_col, F.lit(None).cast("string")).schema
    at = kept.columns.index(ids_col)

    def run(batches):
        token_bytes = load_vocabulary(vocabulary_path).token_bytes
        for batch in batches:
            texts = [
                b"".join(map(token_bytes.__getitem__, ids.values.to_numpy().tolist() if ids.is_valid else [])).decode("utf-8", "replace")
                for ids in batch.column(at)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return kept.mapInArrow(run, schema)
