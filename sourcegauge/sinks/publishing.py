"""Forwarding an uploaded URL list to the queue that the measuring jobs consume.

The queue is a table of records shaped like those of a message queue, one folder per
upload. What an upload will send is stored first, with its place in the queue. Its
batches are then appended some at a time, each append with Spark's success mark as its
commit record. A run that is started again reads the plan and appends what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcegauge import schemas
from sourcegauge.operators.common import dense_rank_order
from sourcegauge.plans.outputs import write_once
from sourcegauge.sinks.results import existing_folders

TOPIC = "users"


def read_queue(spark: SparkSession, queue: str) -> DataFrame:
    """All records of finished appends to ``queue``, in the form of ``URL_MESSAGES``."""
    folders = existing_folders(spark, f"{queue.rstrip('/')}/upload=*/append=*/_SUCCESS")
    return spark.read.schema(schemas.URL_MESSAGES).parquet(*folders) if folders else spark.createDataFrame([], schemas.URL_MESSAGES)


def planned_records(urls: DataFrame, first_offset: int, batch_size: int, partitions: int, batches_per_append: int) -> DataFrame:
    """``urls`` (``repository_url, seq``) with their batch, their place in the queue and the append that brings them.

    Batches go to the queue's partitions in turn.
    """
    numbered = dense_rank_order(urls.select("repository_url", F.col("seq").alias("place")), [F.col("place"), F.col("repository_url")], "n")
    row = F.col("n") - 1
    batch = F.floor(row / batch_size)
    return numbered.select(
        F.col("place").alias("seq"),
        (batch + 1).alias("batch_no"),
        F.lit(TOPIC).alias("topic"),
        F.encode("repository_url", "UTF-8").alias("value"),
        F.pmod(batch, F.lit(partitions)).cast("int").alias("partition"),
        (first_offset + F.floor(batch / partitions) * batch_size + row % batch_size).cast("long").alias("offset"),
        F.floor(batch / batches_per_append).cast("int").alias("append_no"),
    )


def publish_url_batches(
    spark: SparkSession, urls: DataFrame, queue: str, upload: str, batch_size: int = 100, partitions: int = 12, batches_per_append: int = 10_000
) -> DataFrame:
    """Append every row of ``urls`` (``repository_url, seq``) to ``queue``, in batches by ``seq``.

    Repeated and malformed URLs are sent as they are; the consumer sorts them out. ``upload``
    names the list: publishing it again under that name sends only what an earlier run did
    not. One upload is published at a time. Returns ``seq, batch_no, topic, value``.
    """
    own = f"{queue.rstrip('/')}/upload={upload}"

    def plan() -> DataFrame:
        last = read_queue(spark, queue).agg(F.max("offset")).first()[0]
        return planned_records(urls, 0 if last is None else last + 1, batch_size, partitions, batches_per_append)

    records = write_once(spark, f"{own}/plan", plan)
    for i in range((records.agg(F.max("append_no")).first()[0] or 0) + 1):
        sent = records.where(F.col("append_no") == i).select(
            F.lit(None).cast("binary").alias("key"), "value", "topic", "partition", "offset",
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        )
        write_once(spark, f"{own}/append={i}", lambda: sent)
    return records.select("seq", "batch_no", "topic", "value")
