"""Mixing document sources along a training curriculum.

Each source has a weight schedule over training time 0 to 1. Its integral gives
the source's share of all words; shares that ask for more repeats than allowed
are cut to that limit and the excess goes to the others. A source's documents
are laid end to end in an arbitrary fixed order, as often as the share asks, and
each one's place in that row of words is turned into a time by inverting the source's
cumulative demand. What all sources together have asked for by then, as a share of
the whole, is its training position. Sorting by position gives the mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcegauge.session import materialise

SLOTS_PER_SOURCE = 4096


@dataclass(frozen=True)
class Schedule:
    """A weight that moves evenly from ``start`` to ``end`` over training."""

    start: float
    end: float

    @property
    def share(self) -> float:
        return (self.start + self.end) / 2


# Mean weights 3, 1 and 2 in turn.
CURRICULUM = (Schedule(4.0, 2.0), Schedule(0.5, 1.5), Schedule(1.5, 2.5))


def fill_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight with no part above ``most`` times its size.

    What the limit takes from a part is shared out again among the others by
    weight, until none exceeds its limit or all have reached it.
    """
    targets = [0.0] * len(sizes)
    open_parts, left = list(range(len(sizes))), float(total)
    while open_parts:
        weight = sum(weights[i] for i in open_parts)
        full = [i for i in open_parts if left * weights[i] / weight >= most * sizes[i]]
        if not full:
            for i in open_parts:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        open_parts = [i for i in open_parts if i not in full]
    return targets


def place(
    docs: DataFrame,
    curriculum: tuple[Schedule, ...] = CURRICULUM,
    total_share: float = 1.5,
    most_repeats: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``<id_col>, size, source_size, target, taken, positions`` for every row of ``docs``.

    ``size`` counts words that end at ASCII white space, ``taken`` the words the mix
    takes of the document, and ``positions`` holds one training position, from 0 to 1, per visit:
    the share of the mix's words that come before it.
    Sources take the schedules of ``curriculum`` in turn, in code-point order, a null
    source last. Whole documents are taken, at most ``most_repeats`` times. One visit
    per source is then added or dropped if that brings it nearer its target. Rows of equal
    id are separate documents; empty texts are taken like others and cost nothing.
    The list of sources and their totals passes through the driver.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col),
        F.col(source_col).alias("__source"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), F.xxhash64(text)).alias("__order"),
        F.monotonically_increasing_id().alias("__row"),
    ).withColumn("__slot", F.pmod("__order", F.lit(SLOTS_PER_SOURCE)))
    sized = materialise(sized, "document-sizes")
    totals = sized.groupBy("__source").agg(F.sum("size").alias("n")).collect()
    totals.sort(key=lambda r: (r["__source"] is None, r["__source"] or ""))
    sizes = [r["n"] for r in totals]
    schedules = [curriculum[i % len(curriculum)] for i in range(len(totals))]
    targets = fill_targets(sizes, [s.share for s in schedules], total_share * sum(sizes), most_repeats)
    plan = docs.sparkSession.createDataFrame(
        [
            (r["__source"], n, t, s.start, s.end)
            for r, n, t, s in zip(totals, sizes, targets, schedules, strict=True)
        ],
        "s string, source_size long, target double, start double, end double",
    )
    # Words before each document in its source: those of earlier slots, then of its own.
    slots = sized.groupBy("__source", "__slot").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("s").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(F.col("__source").alias("s"), F.col("__slot").alias("slot"), "n").select(
        "s", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__base")
    )
    within = Window.partitionBy("__source", "__slot").orderBy("__order", id_col).rowsBetween(Window.unboundedPreceding, -1)
    laid = (
        sized.withColumn("__before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(slots, F.col("__source").eqNullSafe(F.col("s")) & (F.col("__slot") == F.col("slot")))
        .drop("s", "slot")
        .join(plan, F.col("__source").eqNullSafe(F.col("s")))
        .drop("s")
        .withColumn("__before", F.col("__before") + F.col("__base"))
    )
    # Visit v of a document starts v source lengths after its first; it takes
    # place if its middle still lies before the target.
    starts = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda v: (F.col("__before") + v * F.col("source_size")).cast("double"))
    taken = F.filter(starts, lambda at: at + F.col("size") / 2 < F.col("target"))
    laid = materialise(laid.withColumn("__taken", taken), "document-visits")
    gaps = laid.groupBy(F.col("__source").alias("s")).agg(
        (F.first("target") - F.sum(F.size("__taken") * F.col("size"))).alias("gap")
    )
    off = F.abs(F.col("size") - F.abs("gap"))
    usable = F.when(F.col("gap") > 0, F.size("__taken") < most_repeats).otherwise(F.size("__taken") > 0)
    changed = (
        laid.join(gaps, F.col("__source").eqNullSafe(F.col("s")))
        .where(usable & (off < F.abs("gap")))
        .groupBy("s")
        .agg(F.min_by(F.struct("__row", "gap"), F.struct(off, "__order", "__row")).alias("c"))
        .select(F.col("c.__row").alias("__row"), F.col("c.gap").alias("gap"))
    )
    visits = (
        F.when(F.col("gap") > 0, F.concat("__taken", F.array(F.col("target") - F.col("size"))))
        .when(F.col("gap") < 0, F.slice("__taken", F.lit(1), F.size("__taken") - 1))
        .otherwise(F.col("__taken"))
    )
    done = lambda at: F.greatest(F.lit(0.0), F.least(F.lit(1.0), at / F.col("target")))
    slope, mean = F.col("end") - F.col("start"), (F.col("end") + F.col("start")) / 2
    curved = lambda at: (F.sqrt(F.col("start") ** 2 + 2 * slope * mean * done(at)) - F.col("start")) / slope
    time = lambda at: F.when(slope == 0, done(at)).otherwise(curved(at))
    # All sources together ask for ``first + change * time`` words per unit of time.
    first = sum(t * s.start / s.share for t, s in zip(targets, schedules, strict=True))
    change = sum(t * (s.end - s.start) / s.share for t, s in zip(targets, schedules, strict=True))
    whole = (first + change / 2) or 1.0
    positions = F.transform("__taken", lambda at: (first * time(at) + change / 2 * time(at) ** 2) / whole)
    # At most one changed row per source.
    return laid.join(F.broadcast(changed), "__row", "left").withColumn("__taken", visits).select(
        id_col, "size", "source_size", "target", (F.size("__taken") * F.col("size")).alias("taken"), positions.alias("positions")
    )


def mix(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """``docs`` in training order: each row once per visit, range-sorted by position.

    Rows that share an id are visited as often as all of them together; rows with
    a null id cannot be placed and come first, once each.
    """
    placed = place(docs, id_col=id_col, **settings)
    visits = placed.groupBy(id_col).agg(F.flatten(F.collect_list("positions")).alias("__positions"))
    visits = visits.where(F.col(id_col).isNotNull()).withColumnRenamed(id_col, "__id")
    known = docs.join(visits, F.col(id_col) == F.col("__id"), "left")
    times = F.when(F.col(id_col).isNull(), F.array(F.lit(0.0))).otherwise(F.col("__positions"))
    return known.select(*docs.columns, F.explode(times).alias("__position")).orderBy("__position", id_col).select(docs.columns)
