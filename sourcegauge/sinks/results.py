"""Writing report records: JSON Lines batches, the legacy line format, and the
stored results table keyed by repository key.

Appends are idempotent per batch: every batch owns one subfolder
(``batch=<id>``) that a retry overwrites, and Spark's commit protocol makes the
folder's files visible only when the write job commits. Readers read the whole
results folder with an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sourcegauge import schemas
from sourcegauge.functions import text

LEGACY_FIELDS = [f.name for f in schemas.LEGACY_RECORD.fields]
STORED_COLUMNS = ["repo_key", *LEGACY_FIELDS, "source", "written_at"]


def batch_folder(results_folder: str, batch_id: str | int) -> str:
    return f"{results_folder.rstrip('/')}/batch={batch_id}"


def append_jsonl(report: DataFrame, results_folder: str, batch_id: str | int) -> DataFrame:
    """Append report rows as UTF-8 JSON Lines in the batch's own subfolder and
    return that subfolder read back with the report schema.

    Re-running the same batch replaces its subfolder, so a retried or partly
    failed run never leaves doubled or partial records; other batches are not
    touched.
    """
    folder = batch_folder(results_folder, batch_id)
    report.select(*[f.name for f in schemas.REPO_REPORT.fields]).write.mode("overwrite").option(
        "ignoreNullFields", "false"
    ).json(folder)
    return report.sparkSession.read.schema(schemas.REPO_REPORT).json(folder)


def read_results(spark: SparkSession, results_folder: str) -> DataFrame:
    """All appended report records of a results folder (empty if it has none)."""
    try:
        return spark.read.schema(schemas.REPO_REPORT).option("basePath", results_folder).json(
            f"{results_folder.rstrip('/')}/batch=*"
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schemas.REPO_REPORT)
        raise


def legacy_lines(report: DataFrame) -> DataFrame:
    """``repository_url, line``: each record as one legacy results.json line.

    The object holds exactly the seven legacy fields in order, duplication as a
    32-bit float and ``"NaN"`` when there is none, followed by a comma.
    """
    dup = F.coalesce(F.col("codeDuplication").cast("float"), F.lit(float("nan")).cast("float"))
    record = F.struct(
        F.col("repository_url"),
        F.col("numberOfLines"),
        F.col("libraries"),
        F.col("nestingFactor"),
        dup.alias("codeDuplication"),
        F.col("averageParameters"),
        F.col("averageVariables"),
    )
    return report.select("repository_url", F.concat(F.to_json(record), F.lit(",")).alias("line"))


def write_legacy(report: DataFrame, folder: str) -> DataFrame:
    """Write the legacy lines as a text folder, one line per record."""
    lines = legacy_lines(report)
    lines.select("line").write.mode("overwrite").text(folder)
    return lines


def stored_from_merged(merged: DataFrame) -> DataFrame:
    """Stored-table rows from merged legacy records (``source`` = stored)."""
    return merged.select(
        "repo_key", *LEGACY_FIELDS, F.lit("stored").alias("source"), F.col("shipped_at").alias("written_at")
    )


def merge_results(stored: DataFrame, new_batch: DataFrame, written_at=None) -> DataFrame:
    """The stored table after merging ``new_batch`` (keyed report rows) into it.

    A key present in the new batch takes the new row (``source`` = new);
    every other key keeps its stored row. Deterministic, so merging the same
    batch again gives the same table.
    """
    when = written_at if written_at is not None else F.current_timestamp()
    new_rows = new_batch.select("repo_key", *LEGACY_FIELDS, F.lit("new").alias("source"), when.alias("written_at"))
    kept = stored.select(*STORED_COLUMNS).join(new_rows.select("repo_key"), "repo_key", "left_anti")
    return kept.unionByName(new_rows)


def existing_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders with a file that matches ``pattern``, such as ``.../*/_SUCCESS``."""
    glob = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob)
    return [status.getPath().getParent().toString() for status in found or []]


def _versions(spark: SparkSession, table_folder: str, ending: str = "") -> list[int]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table_folder.rstrip('/')}/version=*{ending}")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [status.getPath().toString() for status in files.globStatus(pattern) or []]
    return [int(path.removesuffix(ending).rpartition("=")[2]) for path in found]


def read_stored(spark: SparkSession, table_folder: str) -> DataFrame | None:
    """The newest complete version of the stored table, or None if there is none yet.

    A folder that holds Parquet files but no versions is read as one table. A
    folder without readable data raises: taking it for an empty table would lose
    what it should hold.
    """
    complete = _versions(spark, table_folder, "/_SUCCESS")
    if complete:
        return spark.read.parquet(version_folder(table_folder, max(complete)))
    if _versions(spark, table_folder):
        return None
    try:
        return spark.read.parquet(table_folder)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def version_folder(table_folder: str, version: int) -> str:
    return f"{table_folder.rstrip('/')}/version={version}"


def upsert_results(spark: SparkSession, new_batch: DataFrame, table_folder: str, written_at=None) -> DataFrame:
    """Merge ``new_batch`` into the stored table at ``table_folder`` as a new version.

    A version counts once Spark has marked its write as successful, so a run that
    stops half-way leaves the table as it was. Older versions stay until their
    owner removes them. Returns the table as stored.
    """
    stored = read_stored(spark, table_folder)
    if stored is None:
        stored = spark.createDataFrame([], new_batch.select("repo_key", *LEGACY_FIELDS).schema).select(
            "*", F.lit("stored").alias("source"), F.current_timestamp().alias("written_at")
        ).limit(0)
    return write_version(spark, merge_results(stored, new_batch, written_at), table_folder)


def write_version(spark: SparkSession, rows: DataFrame, table_folder: str) -> DataFrame:
    """``rows`` written as the next version of the stored table, and read back."""
    folder = version_folder(table_folder, max(_versions(spark, table_folder), default=0) + 1)
    marked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    rows.write.mode("errorifexists").options(**marked).parquet(folder)
    return spark.read.parquet(folder)


def keyed(report: DataFrame) -> DataFrame:
    """Report rows with ``repo_key``; empty keys dropped, the smallest URL kept per key."""
    cols = list(report.columns)
    rows = report.withColumn("repo_key", text.repo_key(F.col("repository_url"))).where(F.col("repo_key") != F.lit(""))
    best = rows.groupBy("repo_key").agg(F.min(F.struct(*cols)).alias("r"))
    return best.select("repo_key", *[F.col("r." + c).alias(c) for c in cols])
