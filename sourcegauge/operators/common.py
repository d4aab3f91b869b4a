"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcegauge.session import materialise


def dense_rank_order(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, without gaps.

    Distributed: rows are range-partitioned and sorted, each partition numbers
    its rows locally, and a per-partition offset (one row per partition) turns
    local numbers into global ones. The numbered rows are stored first: a second
    range partitioning could cut the rows elsewhere. The order keys must be unique.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    numbered = ordered.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__local", F.monotonically_increasing_id() - F.shiftleft(F.col("__pid").cast("long"), 33)
    )
    numbered = materialise(numbered, "numbered-rows")
    counts = numbered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, ["__off"])
    return (
        numbered.join(F.broadcast(offsets), "__pid")
        .withColumn(name, F.col("__off") + F.col("__local") + F.lit(1))
        .drop("__pid", "__local", "__off")
    )


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with a gap-free rank from 1.

    ``orderBy().limit()`` is a distributed top-k (each partition keeps its own
    best ``k``); only those ``k`` rows are numbered in one task.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# Items of one group handled by one join cell when pairs inside the group are
# enumerated; a bigger group is split over a grid of cells.
PAIR_CELL_ITEMS = 256


def pairs_within_groups(
    rows: DataFrame, group: str, item: str, extra: list[str] | None = None, cell_items: int = PAIR_CELL_ITEMS
) -> DataFrame:
    """Every two distinct items of one group: ``group, <item>_a, <item>_b`` (with
    ``item_a < item_b``) plus each side's ``extra`` columns suffixed ``_a``/``_b``.

    ``rows`` holds distinct ``(group, item)``. A group's items are hashed into
    ``s`` buckets, ``s`` growing with the group's size; each left row is copied
    to the ``s`` cells of its grid row and each right row to the ``s`` cells of
    its grid column, so every pair meets in exactly one cell and a large group's
    pairs are spread over ``s * s`` join keys instead of one task.
    """
    extra = extra or []
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("__k"))
    sized = rows.join(sizes, group).withColumn(
        "__s", F.greatest(F.lit(1), F.ceil(F.col("__k") / F.lit(cell_items)).cast("int"))
    )
    bucket = F.pmod(F.xxhash64(item), F.col("__s").cast("long")).cast("int")
    cells = F.sequence(F.lit(0), F.col("__s") - 1)
    left = sized.select(
        group, F.col(item).alias(f"{item}_a"), *[F.col(c).alias(f"{c}_a") for c in extra],
        bucket.alias("__i"), F.explode(cells).alias("__j"),
    )
    right = sized.select(
        group, F.col(item).alias(f"{item}_b"), *[F.col(c).alias(f"{c}_b") for c in extra],
        F.explode(cells).alias("__i"), bucket.alias("__j"),
    )
    return (
        left.join(right, [group, "__i", "__j"])
        .where(F.col(f"{item}_a") < F.col(f"{item}_b"))
        .drop("__i", "__j")
    )
