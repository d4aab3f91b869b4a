"""Writing job outputs into fresh folders under the checkpoint root."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sourcegauge.session import new_run_folder


def write_and_read(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder named after ``name`` and return it read back
    with the same schema."""
    folder = new_run_folder(spark, name)
    df.write.format(fmt).mode("errorifexists").save(folder)
    return spark.read.format(fmt).schema(df.schema).load(folder)


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether Spark has marked a write to ``folder`` as successful."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def write_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table in ``folder``, which ``make`` provides unless an earlier run has finished writing it.

    So a step that must not be repeated, such as a fetch, is done once however often
    its job is started again. An unfinished write is replaced.
    """
    if not is_written(spark, folder):
        make().write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)
    return spark.read.parquet(folder)
