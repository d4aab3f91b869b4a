"""Scoring texts with a byte model that predicts by partial matching.

The model keeps, for every context of up to ``ORDER`` preceding bytes, how often
each next byte followed it in the training texts. A byte is predicted from the
longest known context. If it is not listed there, the model pays for an escape
and goes on with the context one byte shorter, where the bytes already ruled out
no longer count. Each listed byte gives half a count to the escape. The code
lengths of all bytes and of the text's end add up to its score. Texts are scored
as their words, lower-cased and joined by single spaces.

All counts are used, however rare. A byte's probability depends only on it and the
``ORDER`` bytes before, its gram. So the distinct grams of some megabytes of text
at a time are sent to where the counts of their contexts are, and the probabilities
sent back to the texts. No task and no broadcast holds the whole model.

Beside it, every text gets a word-frequency score from exact counts of all
training words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcegauge.functions.shipping import shared as shipped
from sourcegauge.functions.shipping import ship_by_value
from sourcegauge.llm.batches import in_parts
from sourcegauge.session import materialise

ship_by_value(__name__)

ORDER = 5
# Marks for a text's end and the context before its start; UTF-8 has neither byte.
END, START = b"\xff", b"\xfe" * ORDER
DISCOUNT = 0.5
SYMBOLS = 257
BYTES_AT_ONCE = 1 << 20
EMPTY = np.uint64((1 << 64) - 1)
# Contexts with the same last SHARED bytes have their counts in the same bucket. Shorter
# contexts are known everywhere; they have at most 2^(8 * SHARED) continuations.
SHARED = 3
BUCKET_GRAMS = 1 << 19
# Distinct grams and words that a task counts before it passes them on, and rows it passes on at once.
GRAMS_HELD, WORDS_HELD, ROWS_AT_ONCE = 1 << 21, 1 << 17, 1 << 17
NO_GRAMS = np.zeros(0, np.uint64), np.zeros(0, np.int64)
# So many grams are looked up in one copy of a bucket.
GRAMS_PER_COPY = 1 << 28


def _low_bytes(n: int) -> np.uint64:
    return np.uint64((1 << 8 * n) - 1)


class KeyTable:
    """Finds the row numbers of many 64-bit keys at once (open addressing)."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(np.ceil(np.log2(2 * len(keys) + 1))))
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, EMPTY)
        self.rows = np.full(1 << bits, -1, np.int32)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = np.flatnonzero(self.keys[slot] == EMPTY)
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self.keys[slot[placed]], self.rows[slot[placed]] = keys[left[placed]], left[placed]
            rest = np.ones(len(left), bool)
            rest[placed] = False
            left, slot = left[rest], (slot[rest] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row number of each key, -1 for unknown keys."""
        slot = self._slot(keys)
        there = self.keys[slot]
        out = np.where(there == keys, self.rows[slot], -1)
        left = np.flatnonzero((there != keys) & (there != EMPTY))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & self.mask
            there = self.keys[slot]
            hit = there == keys[left]
            out[left[hit]] = self.rows[slot[hit]]
            further = ~hit & (there != EMPTY)
            left, slot = left[further], slot[further]
        return out


@dataclass
class Order:
    """Continuations of the contexts of one length.

    All weights are natural logarithms. ``first`` (reached directly) and ``weight``
    (reached after an escape, still to be divided) are by continuation, the others
    by context.
    """

    grams: KeyTable
    first: np.ndarray
    weight: np.ndarray
    contexts: KeyTable
    total: np.ndarray  # count of all that followed the context
    escape: np.ndarray  # the part of it that escapes have
    leave: np.ndarray  # an escape from this context when it is the first one tried
    shorter: np.ndarray  # row of the context one byte shorter
    remaining: np.ndarray  # weight left in the shorter context after an escape from here
    leave_shorter: np.ndarray  # an escape from the shorter context after one from here


def build_orders(grams: np.ndarray, n: np.ndarray, lengths: range, lower: list[Order]) -> list[Order]:
    """``lower`` and the probability tables of contexts of ``lengths`` bytes, which follow on it.

    ``grams`` are distinct and have every continuation of the contexts they end in, with its count.
    """
    orders = list(lower)
    for length in lengths:
        keys, where = np.unique(grams & _low_bytes(length + 1), return_inverse=True)
        weight = np.bincount(where, n, len(keys)) - DISCOUNT
        listed, start = np.unique(keys >> np.uint64(8), return_index=True)
        own = np.repeat(np.arange(len(listed)), np.diff(start, append=len(keys)))
        escape = DISCOUNT * np.bincount(own, minlength=len(listed))
        total = np.bincount(own, weight, len(listed)) + escape
        shorter, remaining, leave_shorter = np.zeros(len(listed), np.int64), np.zeros(0), np.zeros(0)
        if length:
            low = orders[-1]
            shorter = low.contexts.find(listed & _low_bytes(length - 1))
            ruled_out = np.bincount(own, np.exp(low.weight[low.grams.find(keys & _low_bytes(length))]), len(listed))
            left = np.maximum(low.total[shorter] - ruled_out, low.escape[shorter])
            remaining, leave_shorter = np.log(left), np.log(low.escape[shorter] / left)
        orders.append(
            Order(
                KeyTable(keys), np.log(weight / total[own]), np.log(weight), KeyTable(listed), total, escape,
                np.log(escape / total), shorter, remaining, leave_shorter,
            )
        )
    return orders


def log_probabilities(grams: np.ndarray, orders: list[Order]) -> np.ndarray:
    """Natural logarithm of the probability of each byte; ``grams`` hold it with the ``ORDER`` bytes before."""
    out = np.zeros(len(grams))
    if not orders or not len(orders[0].first):
        return out - np.log(SYMBOLS)
    left = np.arange(len(grams))
    source = np.full(len(grams), -1, np.int64)  # context just escaped from, one byte longer
    for length in range(len(orders) - 1, -1, -1):
        order, keys = orders[length], grams[left]
        row = order.grams.find(keys & _low_bytes(length + 1))
        hit, begun = row >= 0, source >= 0
        if not begun.any():
            out[left[hit]] += order.first[row[hit]]
        else:
            longer = orders[length + 1]
            fresh, late = hit & ~begun, hit & begun
            out[left[fresh]] += order.first[row[fresh]]
            out[left[late]] += order.weight[row[late]] - longer.remaining[source[late]]
        miss = ~hit
        left, source, begun, keys = left[miss], source[miss], begun[miss], keys[miss]
        context = np.full(len(left), -1, np.int64)
        if begun.any():
            context[begun] = longer.shorter[source[begun]]
            out[left[begun]] += longer.leave_shorter[source[begun]]
        new = np.flatnonzero(~begun)
        context[new] = order.contexts.find((keys[new] >> np.uint64(8)) & _low_bytes(length))
        known = new[context[new] >= 0]
        out[left[known]] += order.leave[context[known]]
        source = context
        if not len(left):
            return out
    out[left] -= np.log(SYMBOLS - len(orders[0].first))
    return out


def gram_blocks(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """The bytes of ``texts`` with their contexts, a bounded number at a time.

    Yields the range of texts, their first and end positions within the block, and the block's grams.
    """
    group: list[bytes] = []
    size = done = 0
    for i, text in enumerate(texts):
        group.append(text)
        size += len(text) + 1 + ORDER
        if size < BYTES_AT_ONCE and i + 1 < len(texts):
            continue
        data = np.frombuffer(START + b"".join([t + END + START for t in group]), np.uint8)
        stops = np.cumsum([len(t) + 1 + ORDER for t in group]) - ORDER
        starts = stops - np.array([len(t) + 1 for t in group])
        for low in range(0, int(stops[-1]), BYTES_AT_ONCE):
            high = min(low + BYTES_AT_ONCE, int(stops[-1]))
            grams = data[low + ORDER : high + ORDER].astype(np.uint64)
            for back in range(1, ORDER + 1):
                grams |= data[low + ORDER - back : high + ORDER - back].astype(np.uint64) << np.uint64(8 * back)
            yield done, done + len(group), np.clip(starts, low, high) - low, np.clip(stops, low, high) - low, grams
        done, group, size = i + 1, [], 0


def added_up(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of several lists, in order, and the sums of their counts."""
    grams, n = (np.concatenate(x) for x in zip(*counted, strict=True))
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    return grams[first], np.add.reduceat(n[order], first) if len(first) else n


def _word_rows(words: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(words), pa.binary()), pa.nulls(len(words), pa.int64()), pa.array(list(words.values()), pa.int64())],
        ["word", "gram", "n"],
    )


def _gram_rows(grams: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(grams), ROWS_AT_ONCE):
        own = grams[at : at + ROWS_AT_ONCE].astype(np.int64)
        columns = [pa.nulls(len(own), pa.binary()), pa.array(own), pa.array(n[at : at + ROWS_AT_ONCE])]
        yield pa.RecordBatch.from_arrays(columns, ["word", "gram", "n"])


def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and grams, added up over many texts; only so many of them are held at a time."""
    words, grams = Counter(), NO_GRAMS
    for batch in in_parts(batches, 0):
        data, pending = [], []
        for text in batch.column(0):
            own = text.as_py().lower().split()
            words.update(own)
            data.append(b" ".join(own))
        words[b""] += len(data)
        for *_, found in gram_blocks(data):
            found = found[found & np.uint64(0xFF) != np.uint64(START[0])]
            pending.append(np.unique(found, return_counts=True))
        grams = added_up([grams, *pending])
        if len(words) >= WORDS_HELD:
            yield _word_rows(words)
            words = Counter()
        if len(grams[0]) >= GRAMS_HELD:
            yield from _gram_rows(*grams)
            grams = NO_GRAMS
    yield _word_rows(words)
    yield from _gram_rows(*grams)


def corpus_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, gram, n``: how often each lower-cased word (``gram`` null) and each
    byte with its full context (``word`` null) occurs in all of ``docs``.

    Every text ends in one empty word.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))

    counted = texts.mapInArrow(count_batches, "word binary, gram bigint, n bigint")
    return counted.groupBy("word", "gram").agg(F.sum("n").alias("n"))


def by_bucket(grams: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that sorts ``grams`` by bucket, and where each bucket is in it."""
    context = (grams >> np.uint64(8)) & _low_bytes(SHARED)
    bucket = ((context * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    found, start = np.unique(bucket[order], return_index=True)
    return order, [(int(k), slice(a, b)) for k, a, b in zip(found, start, [*start[1:], len(grams)], strict=True)]


def distinct(grams: np.ndarray) -> np.ndarray:
    """Sorted distinct values. Sorting numbers is several times faster than hashing them."""
    grams = np.sort(grams)
    return grams[np.append(True, grams[1:] != grams[:-1])] if len(grams) else grams


def distinct_grams(texts: list[bytes]) -> np.ndarray:
    return distinct(np.concatenate([distinct(grams) for *_, grams in gram_blocks(texts)]))


def normal_texts(texts: pa.Array) -> list[bytes]:
    return [b" ".join(text.as_py().lower().split()) for text in texts]


@dataclass
class TextModel:
    """Byte model of contexts shorter than ``SHARED``, the number of buckets for the
    longer ones, the frequent words with their counts, and the totals of all words."""

    orders: list[Order]
    buckets: int
    frequent: dict[bytes, int]
    least_frequent: int
    train_tokens: int
    vocabulary: int


def build_model(counts: DataFrame, finest_word: int = 1 << 20) -> TextModel:
    """Model from ``corpus_counts``.

    Words below one ``finest_word``-th of all words are not broadcast; ``score``
    looks them up by a join.
    """
    words, grams = counts.where("word is not null"), counts.where("gram is not null")
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    short = grams.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * SHARED) - 1)).alias("key"))
    short = short.agg(F.sum("n").alias("n"), F.count("n").alias("grams")).toArrow()
    keys, n = short.column("key").to_numpy().astype(np.uint64), short.column("n").to_numpy()
    buckets = 2 * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(buckets, int(short.column("grams").to_numpy().sum()) // BUCKET_GRAMS)
    least = tokens // finest_word + 1
    frequent = words.where(F.col("n") >= least).select("word", "n").toArrow()
    known = dict(zip(frequent.column("word").to_pylist(), frequent.column("n").to_pylist(), strict=True))
    return TextModel(build_orders(keys, n, range(SHARED), []), buckets, known, least, tokens, vocabulary)


def counts_by_bucket(counts: DataFrame, buckets: int) -> DataFrame:
    """``bucket, grams, n``: the gram counts of ``corpus_counts``, many to a row."""

    def packed(pending):
        grams = np.concatenate([b.column(0).to_numpy() for b in pending]).astype(np.uint64)
        n = np.concatenate([b.column(1).to_numpy() for b in pending])
        order, places = by_bucket(grams, buckets)
        grams, n = grams[order], n[order]
        columns = [[k for k, _ in places], [grams[at].tobytes() for _, at in places], [n[at].tobytes() for _, at in places]]
        kinds = [pa.int32(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "grams", "n"])

    def run(batches):
        pending, size = [], 0
        for batch in batches:
            pending.append(batch)
            size += batch.num_rows
            if size >= 1 << 20:
                yield packed(pending)
                pending, size = [], 0
        if size:
            yield packed(pending)

    return counts.where("gram is not null").select("gram", "n").mapInArrow(run, "bucket int, grams binary, n binary")


def gram_probabilities(parts: DataFrame, counts: DataFrame, shared, buckets: int) -> DataFrame:
    """``part, bucket, data``: the log-probabilities of the grams in each row of ``parts``, in their order.

    Only buckets that are asked for more than ``GRAMS_PER_COPY`` grams are copied, as often
    as that takes, so no task grows with the texts.
    """
    questions = parts.where("bucket is not null")
    loads = questions.groupBy("bucket").agg((F.sum(F.octet_length("data")) / (8 * GRAMS_PER_COPY) + 1).cast("long").alias("copies"))
    # Every hot bucket stands for GRAMS_PER_COPY grams of text, so there are few.
    hot = F.broadcast(loads.where("copies > 1"))
    copies = F.coalesce("copies", F.lit(1))
    asked = questions.join(hot, "bucket", "left").select(
        "bucket", F.pmod(F.xxhash64("part"), copies).alias("copy"), "part", F.col("data").alias("grams"), F.lit(None).cast("binary").alias("n")
    )
    known = counts_by_bucket(counts, buckets).join(hot, "bucket", "left").select(
        "bucket", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)).alias("copy"),
        F.lit(None).cast("long").alias("part"), "grams", "n",
    )
    # The counts of a bucket come before what is looked up in them.
    both = known.unionByName(asked).repartition("bucket", "copy").sortWithinPartitions("bucket", "copy", F.col("part").asc_nulls_first())

    def run(batches):
        place, listed, orders, shorter = None, [], None, shared().orders
        for batch in batches:
            answers = []
            for bucket, copy, part, grams, n in zip(*batch.columns, strict=True):
                if place != (bucket.as_py(), copy.as_py()):
                    place, listed, orders = (bucket.as_py(), copy.as_py()), [], None
                grams = np.frombuffer(grams.as_buffer(), np.uint64)
                if n.is_valid:
                    listed.append((grams.copy(), np.frombuffer(n.as_buffer(), np.int64).copy()))
                    continue
                if orders is None:
                    own = [np.concatenate(x) for x in zip(*listed, strict=True)] or [np.zeros(0, np.uint64), np.zeros(0, np.int64)]
                    orders, listed = build_orders(*own, range(SHARED, ORDER + 1), shorter), []
                answers.append((part.as_py(), place[0], log_probabilities(grams, orders).astype(np.float32).tobytes()))
            kinds = [pa.int64(), pa.int32(), pa.binary()]
            columns = zip(*answers, strict=True) if answers else [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["part", "bucket", "data"])

    return both.mapInArrow(run, "part bigint, bucket int, data binary")


def score(docs: DataFrame, counts: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with each text's scores under the model of ``counts``.

    Adds ``n_tokens`` (words and the end), ``n_known`` (those in the training
    texts), ``train_tokens``, ``base_score`` (base-10 logarithm of the add-one word
    probability) and ``score`` (that of the byte model). A null text counts as
    empty and still has its end. ``counts`` must be a stored table.
    """
    model = build_model(counts)
    buckets = model.buckets
    shared = shipped(docs.sparkSession, model)
    names = [c for c in docs.columns if c not in (text_col, "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    kept = docs.select(names)
    rows = docs.select(*names, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("__text"))
    rare = "array<struct<word:binary,n:int>>"
    added = {"n_tokens": "bigint", "n_known": "bigint", "log_sum": "double", "score": "double", "rare": rare}
    schema = kept.selectExpr("*", *(f"cast(null as {kind}) {name}" for name, kind in added.items())).schema

    def cut(batches):
        # One row with the texts of a part (bucket null), and one per bucket with its distinct grams.
        first = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(in_parts(batches, len(names))):
            data = normal_texts(batch.column(batch.num_columns - 1))
            grams = distinct_grams(data)
            order, places = by_bucket(grams, buckets)
            grams = grams[order]
            batch = pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(data, pa.binary())], batch.schema.names)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([first + i] * (len(places) + 1), pa.int64()),
                    pa.array([None, *(k for k, _ in places)], pa.int32()),
                    pa.array([sink.getvalue().to_pybytes(), *(grams[at].tobytes() for _, at in places)], pa.binary()),
                ],
                ["part", "bucket", "data"],
            )

    def scored_part(batch, answers, frequent):
        data = batch.column(batch.num_columns - 1).to_pylist()
        known_grams = distinct_grams(data)
        order, _ = by_bucket(known_grams, buckets)
        weights = np.empty(len(order))
        weights[order] = np.concatenate(answers)
        scores = np.zeros(len(data))
        place = KeyTable(known_grams)
        for first, end, starts, stops, grams in gram_blocks(data):
            running = np.append(0, np.cumsum(weights[place.find(grams)]))
            scores[first:end] += running[stops] - running[starts]
        n_tokens, n_known, log_sum, unknown = [], [], [], []
        for text in data:
            words = Counter(text.split())
            words[b""] = 1
            known = [(n, math.log10(frequent[w] + 1)) for w, n in words.items() if w in frequent]
            n_tokens.append(words.total())
            n_known.append(sum(n for n, _ in known))
            log_sum.append(sum(n * x for n, x in known))
            unknown.append([{"word": w, "n": n} for w, n in words.items() if w not in frequent])
        return pa.RecordBatch.from_arrays(
            [
                *batch.columns[:-1],
                pa.array(n_tokens, pa.int64()),
                pa.array(n_known, pa.int64()),
                pa.array(log_sum, pa.float64()),
                pa.array(scores / np.log(10)),
                pa.array(unknown, pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int32())]))),
            ],
            schema.names,
        )

    def run(batches):
        answers, frequent = [], shared().frequent
        for batch in batches:
            for bucket, data in zip(batch.column(1), batch.column(2), strict=True):
                if bucket.is_valid:
                    answers.append(np.frombuffer(data.as_buffer(), np.float32).copy())
                    continue
                for part in pa.ipc.open_stream(data.as_buffer()):
                    yield scored_part(part, answers, frequent)
                answers = []

    parts = materialise(rows.mapInArrow(cut, "part bigint, bucket int, data binary"), "text-parts")
    answered = gram_probabilities(parts, counts, shared, buckets).unionByName(parts.where("bucket is null"))
    # The texts of a part come after the probabilities of all its grams.
    answered = answered.repartition("part").sortWithinPartitions("part", F.col("bucket").asc_nulls_last())
    scored = answered.mapInArrow(run, schema).withColumn("__row", F.monotonically_increasing_id())
    scored = materialise(scored, "text-scores")
    # Each rare word is below a millionth of the corpus, so no join key is hot.
    rare_counts = counts.where((F.col("word").isNotNull()) & (F.col("n") < model.least_frequent)).select("word", F.col("n").alias("c"))
    looked_up = (
        scored.select("__row", F.explode("rare").alias("r"))
        .select("__row", "r.word", "r.n")
        .join(rare_counts, "word")
        .groupBy("__row")
        .agg(F.sum("n").alias("rare_known"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("rare_sum"))
    )
    divisor = float(np.log10(model.train_tokens + model.vocabulary + 1))
    return scored.join(looked_up, "__row", "left").select(
        *names,
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * divisor).alias("base_score"),
        "score",
    )
