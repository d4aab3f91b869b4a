"""Reading repository URLs: the message queue and the uploaded CSV list.

Both readers keep every spelling as sent; validation happens in
``operators.intake`` so rejected records can be quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcegauge import schemas
from sourcegauge.operators.common import dense_rank_order

HEADER = "repository_url"

# A quoted CSV field: an opening quote, then runs of non-quotes or doubled quotes.
_QUOTED_FIELD = r'^"([^"]*(?:""[^"]*)*)'


def kafka_url_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "users", **options: str) -> DataFrame:
    """The URL topic as a streaming DataFrame with the queue record schema.

    Needs Spark's Kafka connector on the classpath. Extra ``kafka.*`` options
    carry security settings, e.g. ``kafka__security__protocol="SASL_SSL"``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key.replace("__", "."), value)
    return reader.load().select(*[f.name for f in schemas.URL_MESSAGES.fields])


def queue_records_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Queue records landed as Parquet files in ``folder``, read as a stream with
    the fixed record schema (the offline stand-in for the Kafka source)."""
    reader = spark.readStream.schema(schemas.URL_MESSAGES).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def queue_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """The stored queue table at ``path`` read as a stream, whether it is one
    Parquet file or a folder of part files."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return queue_records_stream(spark, path)
    folder, _, name = path.rpartition("/")
    return queue_records_stream(spark, folder, glob=name)


def decode_queue_records(records: DataFrame) -> DataFrame:
    """Decode record values as UTF-8 (invalid sequences replaced) into ``repository_url``.

    Keeps ``partition, offset, timestamp``; tombstones keep a null URL. Works on
    batch and streaming frames.
    """
    return records.select(
        F.make_valid_utf8(F.col("value").cast("string")).alias("repository_url"),
        "partition",
        "offset",
        "timestamp",
    )


def read_url_stream(url_messages: DataFrame) -> DataFrame:
    """Queue records as URLs: one row per distinct (partition, offset) with a value.

    ``seq`` numbers rows by ``(timestamp, partition, offset)`` from 1 without
    gaps; later jobs take it as arrival order.
    """
    records = url_messages.dropDuplicates(["partition", "offset"]).where(F.col("value").isNotNull())
    decoded = decode_queue_records(records)
    ordered = dense_rank_order(decoded, [F.col("timestamp"), F.col("partition"), F.col("offset")])
    return ordered.select("repository_url", "partition", "offset", "timestamp", F.col("seq").cast("long"))


def list_field(line) -> F.Column:
    """First CSV field of a list line, after dropping one trailing carriage return.

    A field opening with a double quote runs to its closing quote and loses
    both quotes, with doubled quotes standing for one; any other field runs to
    the first comma.
    """
    body = F.regexp_replace(line, r"\r\z", "")
    quoted = F.replace(F.regexp_extract(body, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
    plain = F.substring_index(body, ",", 1)
    return F.when(body.startswith('"'), quoted).otherwise(plain)


def parse_url_list(url_list: DataFrame, file_col: str | None = None) -> DataFrame:
    """Every list line with its parsed field and whether it is a header line.

    Columns: ``line_no, line, field, is_header``. The header is the line with
    the smallest ``line_no`` when its field is exactly ``repository_url``. With
    ``file_col``, every file that this column names has its own header.
    """
    parsed = url_list.select("line_no", "line", list_field(F.col("line")).alias("field"))
    first = url_list.groupBy(*([file_col] if file_col else [])).agg(F.min("line_no").alias("line_no"))
    header = parsed.where(F.col("field") == F.lit(HEADER)).select("line_no").join(first, "line_no", "left_semi")
    flagged = header.withColumn("is_header", F.lit(True))
    return parsed.join(F.broadcast(flagged), "line_no", "left").select(
        "line_no", "line", "field", F.coalesce(F.col("is_header"), F.lit(False)).alias("is_header")
    )


def read_url_list(url_list: DataFrame, file_col: str | None = None) -> DataFrame:
    """The uploaded list as ``repository_url, seq``: header and blank lines skipped,
    repeated URLs kept."""
    parsed = parse_url_list(url_list, file_col)
    return parsed.where(~F.col("is_header") & (F.col("field") != F.lit(""))).select(
        F.col("field").alias("repository_url"), F.col("line_no").alias("seq")
    )


def read_url_csv(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded CSV files of URLs read as raw lines (one-column schema), then parsed
    like the stored list. Line numbers follow the order within each input file, and
    each file may start with a header."""
    lines = spark.read.schema("line string").option("lineSep", "\n").text(path)
    numbered = lines.select(
        (F.monotonically_increasing_id() + 1).alias("line_no"), "line", F.col("_metadata.file_path").alias("file")
    )
    return read_url_list(numbered, "file")
