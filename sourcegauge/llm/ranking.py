"""Lexical search that ranks all documents for each of a set of query texts.

A document is a vector of term impacts: a term weighs the more, the fewer documents
hold it and the more often this one does, against its length. A query's score is
the sum of the impacts of its terms. Only the terms of the queries matter, so the
vectors are as short as the queries' vocabulary allows.

The vectors are sorted by length and cut into buckets. By the Cauchy-Schwarz
inequality no vector scores more than its length times the query's, so buckets of
short vectors are skipped once a query has enough better results. Within a bucket
only the postings of the query's rarest terms are read at first, as many as it takes
to rule out every vector that has none of them. What a vector can still gain from
the other terms is bounded by what is left of both lengths. The vectors that might
make it are then scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcegauge.functions.shipping import ship_by_value
from sourcegauge.llm.batches import in_parts
from sourcegauge.session import materialise

ship_by_value(__name__)

# Queries are searched for together as long as their texts hold no more bytes than this.
QUERY_BYTES_AT_ONCE = 8 << 20
# Room for rounding in the bounds, which are floating-point numbers; scores are integers.
SLACK = 1 + 1e-9
# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TO_TERMS).split()


def packed_column(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed arrays, and where each row's begin and end."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets // np.dtype(kind).itemsize
    return np.frombuffer(column.buffers()[2] or b"", kind)[offsets[0] : offsets[-1]], offsets - offsets[0]


def term_counts(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """How often each document holds each term of ``vocabulary``.

    A row of ``id, n_terms, terms, counts`` per document with any term at all, the last
    two packed, and per task a row with ``holding``: how many documents hold each term.
    """
    number = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    names = ["id", "n_terms", "terms", "counts", "holding"]
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches):
        known, id_type = number.value, None
        holding = np.zeros(len(known), np.int64)
        for batch in in_parts(batches, 1):
            id_type = batch.column(0).type
            kept, n_terms, terms, counts = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                found = Counter(terms_of(text.as_py()))
                if not found:
                    continue
                own = np.array([(known[t], n) for t, n in found.items() if t in known], np.int32).reshape(-1, 2)
                own = own[np.argsort(own[:, 0])]
                holding[own[:, 0]] += 1
                kept.append(i)
                n_terms.append(found.total())
                terms.append(own[:, 0].tobytes())
                counts.append(own[:, 1].tobytes())
            columns = [pa.array(n_terms, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())]
            ids = batch.column(0).take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *columns, pa.nulls(len(kept), pa.list_(pa.int64()))], names)
        if id_type is not None:
            nothing = [pa.nulls(1, t) for t in (id_type, pa.int64(), pa.binary(), pa.binary())]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array([holding], pa.list_(pa.int64()))], names)

    return texts.mapInArrow(run, f"id {kind}, n_terms bigint, terms binary, counts binary, holding array<bigint>")


def term_weights(n_docs: int, holding: np.ndarray) -> np.ndarray:
    """The weight of terms that so many of ``n_docs`` documents hold."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)


def impact_vectors(counted: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """``id, terms, impacts, length`` of every document with an impact above 0, longest vectors first.

    ``bucket`` numbers the parts of this order.
    """
    shared = counted.sparkSession.sparkContext.broadcast(weights)
    rows = counted.where("terms is not null").select("id", "terms", "counts", "n_terms")
    names = ["id", "terms", "impacts", "length"]

    def run(batches):
        for batch in batches:
            terms, at = packed_column(batch.column(1), np.int32)
            counts = packed_column(batch.column(2), np.int32)[0].astype(np.int64)
            spread = 100 - 75 + 75 * batch.column(3).to_numpy() * n_docs // n_terms
            spread = np.repeat(spread, np.diff(at))
            impacts = shared.value[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * spread))
            squares = np.append(0, np.cumsum(impacts.astype(float) ** 2))
            data = [impacts[a:b].tobytes() for a, b in zip(at, at[1:])]
            length = np.sqrt(np.maximum(0, squares[at[1:]] - squares[at[:-1]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(data, pa.binary()), pa.array(length)], names)

    kind = counted.schema["id"].dataType.simpleString()
    vectors = rows.mapInArrow(run, f"id {kind}, terms binary, impacts binary, length double").where("length > 0")
    parts = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ids keep vectors of one length, such as copies, from landing in one part.
    by_length = vectors.repartitionByRange(parts, F.col("length").desc(), "id").sortWithinPartitions(F.col("length").desc())
    return by_length.withColumn("bucket", F.spark_partition_id())


class Bucket:
    """The impact vectors of one batch, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int):
        self.terms, self.at = packed_column(batch.column(1), np.int32)
        self.impacts = packed_column(batch.column(2), np.int64)[0]
        self.lengths = batch.column(3).to_numpy()
        order = np.argsort(self.terms, kind="stable")
        self.docs = np.repeat(np.arange(batch.num_rows), np.diff(self.at))[order]
        self.by_term = self.impacts[order]
        self.starts = np.searchsorted(self.terms[order], np.arange(n_terms + 1))

    def candidates(self, terms: np.ndarray, times: np.ndarray, least: int) -> np.ndarray:
        """Documents that may score ``least`` or more for a query of ``terms``, each ``times`` often."""
        longest = self.lengths.max()
        postings = self.starts[terms + 1] - self.starts[terms]
        order = np.argsort(postings, kind="stable")
        # Length of the query without its first terms: what they leave open.
        rest = np.sqrt(np.append(np.cumsum((times[order] ** 2)[::-1])[::-1], 0))
        if rest[0] * longest * SLACK < least:
            return np.zeros(0, np.int64)
        focus = int(np.argmax(rest * longest * SLACK < least))
        score, seen = np.zeros(len(self.lengths)), np.zeros(len(self.lengths))
        for i in order[:focus].tolist():
            own = slice(self.starts[terms[i]], self.starts[terms[i] + 1])
            impacts = self.by_term[own].astype(float)
            score[self.docs[own]] += times[i] * impacts
            seen[self.docs[own]] += impacts**2
        # Rounding must not make the unseen rest of a vector too short.
        unseen = np.sqrt(np.maximum(0, self.lengths**2 * SLACK - seen))
        return np.flatnonzero((score > 0) & ((score + rest[focus] * unseen) * SLACK >= least))

    def scores(self, docs: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact scores of ``docs``; ``query`` has the count of every term."""
        first, sizes = self.at[docs], self.at[docs + 1] - self.at[docs]
        ends = np.cumsum(sizes)
        flat = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - sizes), sizes)
        running = np.append(0, np.cumsum(query[self.terms[flat]] * self.impacts[flat]))
        return running[ends] - running[ends - sizes]


def best_of_buckets(vectors: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], least: list[int], n_terms: int, k: int) -> DataFrame:
    """``query, id, score``: the ``k`` best documents that each task finds for each query, if they score ``least``."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, least))

    def run(batches):
        queries, least = shared.value
        least, best, id_type = list(least), [[] for _ in queries], None
        for batch in batches:
            if not batch.num_rows:
                continue
            id_type, ids = batch.column(0).type, batch.column(0)
            place = np.empty(batch.num_rows, np.int64)
            place[pc.sort_indices(ids).to_numpy()] = np.arange(batch.num_rows)
            bucket = Bucket(batch, n_terms)
            for q, (terms, times) in enumerate(queries):
                docs = bucket.candidates(terms, times, least[q])
                if not len(docs):
                    continue
                query = np.zeros(n_terms, np.int64)
                query[terms] = times
                scores = bucket.scores(docs, query)
                top = np.lexsort((place[docs], -scores))[:k]
                found = [(-int(scores[i]), (x := ids[int(docs[i])].as_py()) is None, x) for i in top if scores[i] >= least[q]]
                # Ids tell equal scores apart; nulls come last and are not compared.
                best[q] = sorted(best[q] + found, key=lambda r: r if not r[1] else r[:2])[:k]
                if len(best[q]) == k:
                    least[q] = max(least[q], -best[q][-1][0])
        rows = [(q, x, -score) for q, own in enumerate(best) for score, _, x in own]
        if rows:
            columns = zip(zip(*rows), (pa.int32(), id_type, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["query", "id", "score"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "terms", "impacts", "length").mapInArrow(run, f"query int, id {kind}, score bigint")


def top_documents(docs: DataFrame, queries: DataFrame, k: int, id_col: str, text_col: str, query_col: str, query_text_col: str) -> DataFrame:
    """``rank`` for queries few enough to be broadcast; their rows pass through the driver."""
    spark = docs.sparkSession
    texts = queries.select(query_col, F.coalesce(query_text_col, F.lit(""))).distinct().collect()
    counts = [Counter(terms_of(text.encode())) for _, text in texts]
    vocabulary = sorted(set().union(*counts))
    counted = materialise(term_counts(docs, vocabulary, id_col, text_col), "term-counts")
    n_docs, n_terms = counted.agg(F.count("n_terms"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.posexplode("holding").alias("term", "n")).groupBy("term").agg(F.sum("n")).collect():
        holding[term] = n
    weights = term_weights(n_docs, holding)
    vectors = materialise(impact_vectors(counted, weights, n_docs, n_terms), "impact-vectors")

    number = {term: i for i, term in enumerate(vocabulary)}
    asked = [(np.array([number[t] for t in own], np.int64), np.array(list(own.values()), np.int64)) for own in counts]
    best = lambda where, least: best_of_buckets(vectors.where(where), asked, least, len(vocabulary), k)
    first = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    top = lambda found: found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    # The longest vectors tell every query what others must reach.
    longest = materialise(top(best("bucket = 0", [1] * len(asked))), "longest-vectors")
    reached = {r["query"]: r["score"] for r in longest.where(F.col("rank") == k).collect()}
    others = best("bucket > 0", [reached.get(q, 1) for q in range(len(asked))])
    names = [(q, own[0]) for q, own in enumerate(texts)]
    kind = queries.schema[query_col].dataType.simpleString()
    names = F.broadcast(spark.createDataFrame(names, f"query int, __name {kind}"))
    return top(longest.drop("rank").unionByName(others)).join(names, "query").select(
        F.col("__name").alias(query_col), "rank", F.col("id").alias(id_col), "score"
    )


def rank(
    docs: DataFrame, queries: DataFrame, k: int = 10,
    id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """``<query_col>, rank, <id_col>, score``: the ``k`` best documents for each query text, best first.

    Every document with a score above 0 takes part; equal scores are ranked by id, null
    ids last. Documents that share an id are ranked each by itself. A null or empty text
    has no terms: as a query it finds nothing, as a document it is not counted. Equal
    rows of ``queries`` are one query. Large query sets are searched for in turns.
    """
    size = queries.agg(F.sum(F.octet_length(F.col(query_text_col)))).first()[0] or 0
    turns = size // QUERY_BYTES_AT_ONCE + 1
    turn = F.pmod(F.xxhash64(query_text_col), F.lit(turns))
    found = None
    for i in range(turns):
        own = top_documents(docs, queries.where(turn == i), k, id_col, text_col, query_col, query_text_col)
        found = own if found is None else found.unionByName(own)
    return found
