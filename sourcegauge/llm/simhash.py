"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority vote of that bit over
the hashes of its word shingles. Two fingerprints are linked when they differ
in at most ``max_bits`` bits.

Links are found without comparing all pairs. The fingerprint is cut into
``max_bits // 2 + 1`` segments, so of two linked fingerprints at least one
segment differs in at most one bit. Every segment is indexed once per bit with
that bit wiped out; such a segment then agrees in at least one of its variants.
An equality join on the variants gives the candidates and the join condition
checks the whole distance, so only true links leave the join.

The index has 64 rows per fingerprint, far more than Spark expects from the size of
the table it is made of. Its joins therefore ask to be merged; Spark would otherwise
send one side whole to its driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcegauge.functions.shipping import ship_by_value
from sourcegauge.operators.duplicates import connected_components
from sourcegauge.session import materialise

ship_by_value(__name__)

BITS = 64
SHINGLES_AT_ONCE = 1 << 18


def simhash(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of one UTF-8 text.

    ASCII letters are lower-cased and words end at ASCII white space. A text of
    fewer words than a shingle counts as one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last], ends[last:]
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[i : i + SHINGLES_AT_ONCE].tolist(), ends[i : i + SHINGLES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, fingerprint`` for every row of ``docs``; a null text counts as empty."""
    narrow = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("__text"))

    def run(batches):
        for batch in batches:
            found = [simhash(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], [id_col, "fingerprint"])

    kind = narrow.schema[id_col].dataType.simpleString()
    return narrow.mapInArrow(run, f"`{id_col}` {kind}, fingerprint bigint")


def _segment_width(max_bits: int) -> int:
    return -(-BITS // (max_bits // 2 + 1))


def _variants(fingerprint: str, max_bits: int) -> Column:
    """One key per bit: the bit's segment without that bit, and the bit's number."""
    width = _segment_width(max_bits)
    key = (
        f"((shiftrightunsigned({fingerprint}, cast(b div {width} * {width} as int)) & {(1 << width) - 1}L)"
        f" & ~shiftleft(1L, cast(b % {width} as int)))"
    )
    return F.expr(f"transform(sequence(0, {BITS - 1}), b -> struct(b as bit, {key} as rest))")


def _first_agreeing_bit(differing: str, max_bits: int) -> str:
    """SQL for the one variant under which a linked pair is reported: that of the
    first segment with at most one differing bit, at that bit or else its first."""
    width = _segment_width(max_bits)
    cases = []
    for low in range(0, BITS, width):
        segment = f"(shiftrightunsigned({differing}, {low}) & {(1 << width) - 1}L)"
        at = f"greatest({low}, {low} + bit_count({segment} - 1))"
        cases.append(f"when {segment} = 0 then {low} when bit_count({segment}) = 1 then {at}")
    return f"case {' '.join(cases)} end"


def pivot_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Index rows ``bit, rest, node, fingerprint, n, first, last`` of keys that several fingerprints have.

    Each key's fingerprints of most and of fewest documents are its pivots. ``first``
    and ``last`` name them where the row is linked to them. Pivots settle a key of up
    to three fingerprints, which is what chance gives, so of those keys only linked
    rows are returned; larger keys (``n`` fingerprints) come whole.
    """
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = distinct.repartition(parts, "node").select("node", "fingerprint", "n_docs", F.explode(_variants("fingerprint", max_bits)).alias("v"))
    keys = spread.select("node", "fingerprint", "n_docs", "v.bit", "v.rest")
    place = F.struct("n_docs", (-F.col("node")).alias("rank"), "fingerprint")
    pivots = keys.groupBy("bit", "rest").agg(F.count("*").alias("n"), F.max(place).alias("a"), F.min(place).alias("b")).where("n > 1")
    linked = lambda pivot: F.expr(f"if(node != -{pivot}.rank and bit_count(fingerprint ^ {pivot}.fingerprint) <= {max_bits}, -{pivot}.rank, null)")
    shared = keys.join(pivots.hint("merge"), ["bit", "rest"]).where(linked("a").isNotNull() | linked("b").isNotNull() | (F.col("n") > 3))
    return materialise(shared.select("bit", "rest", "node", "fingerprint", "n", linked("a").alias("first"), linked("b").alias("last")), "simhash-index")


def links_between_groups(keys: DataFrame, labels: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``src, dst`` of linked nodes of one key that ``labels`` (``node, label``) does not join yet.

    Only nodes outside the largest group of their key are compared with the key's others,
    so a dense group meets the few strangers among it and never itself.
    """
    large = keys.where("n > 3").select("bit", "rest", "node", "fingerprint").join(labels.hint("merge"), "node", "left")
    large = materialise(large.withColumn("label", F.coalesce("label", "node")), "simhash-large-keys")
    sizes = large.groupBy("bit", "rest", "label").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bit", "rest").agg(F.max(F.struct("n", "label")).alias("largest"))
    strangers = large.join(largest.hint("merge"), ["bit", "rest"]).where("label != largest.label")
    differing = "(a.fingerprint ^ b.fingerprint)"
    pairs = strangers.alias("a").join(
        large.alias("b").hint("merge"),
        F.expr(
            "a.bit = b.bit and a.rest = b.rest and a.label != b.label"
            f" and bit_count{differing} <= {max_bits} and a.bit = {_first_agreeing_bit(differing, max_bits)}"
        ),
    )
    return pairs.select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))


def linked_groups(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """``node, label``: the smallest node reachable over links, for every node that has one.

    ``distinct`` holds ``node, fingerprint, n_docs``, each fingerprint once. Links to
    the pivots of the index come first. They join nearly all of a dense group of near
    copies, so that few pairs are left for the comparison of the rest, which only
    looks for links between groups. Links inside a group would add nothing to it.
    """
    keys = pivot_links(distinct, max_bits)
    to_pivots = keys.select(F.col("node").alias("src"), F.explode(F.array_compact(F.array("first", "last"))).alias("dst")).distinct()
    labels = materialise(connected_components(to_pivots), "simhash-labels")
    between = links_between_groups(keys, labels, max_bits)
    return connected_components(labels.select(F.col("node").alias("src"), F.col("label").alias("dst")).unionByName(between))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``<id_col>, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document's own
    included. Documents with equal fingerprints are one node of the link graph,
    so a group of copies costs one row per copy, not one per pair. Rows with a
    null id belong to their fingerprint's group but never name it; a group of
    such rows alone has a null ``component_id``.
    """
    marked = materialise(fingerprints(docs, shingle_words, id_col, text_col), "simhash-fingerprints")
    distinct = materialise(
        marked.where(F.col(id_col).isNotNull()).groupBy("fingerprint").agg(F.min(id_col).alias("node"), F.count("*").alias("n_docs")),
        "simhash-distinct",
    )
    groups = distinct.join(linked_groups(distinct, max_bits).hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("label", "node").alias("component_id")
    )
    return marked.join(groups.hint("merge"), "fingerprint", "left").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the smallest id.

    Every row counts by itself, also if it shares its id with others. A null id
    comes after all others.
    """
    rows = materialise(docs.withColumn("__row", F.monotonically_increasing_id()), "documents-by-row")
    groups = near_duplicate_groups(rows, shingle_words, max_bits, "__row", text_col).select("__row", "component_id")
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("__row"))
    first = rows.select("__row", order.alias("place")).join(groups.hint("merge"), "__row").groupBy("component_id").agg(F.min("place").alias("first"))
    return rows.join(first.select("first.__row").hint("merge"), "__row", "left_semi").select(docs.columns)
