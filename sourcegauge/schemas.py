"""Explicit schemas of the raw tables and of the records this library writes.

Every reader in the library passes one of these to Spark instead of inferring a
schema, so a malformed file fails loudly and columns keep fixed types.
"""

from pyspark.sql import types as T

URL_MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

URL_LIST = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REPO_FILES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("repository_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("fetch_error", T.StringType()),
    ]
)

# Fetched files: before the rows of its files, every fetch has one without a path. It
# tells how the fetch went: the commit read or the error, when it began, and when to
# try again.
FETCHED_FILES = T.StructType(
    REPO_FILES.fields
    + [
        T.StructField("commit_id", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("retry_at", T.TimestampType()),
    ]
)

RESULT_LOG = T.StructType(
    [
        T.StructField("instance", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("shipped_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "url_messages": URL_MESSAGES,
    "url_list": URL_LIST,
    "repo_files": REPO_FILES,
    "result_log": RESULT_LOG,
}

# The seven fields of a legacy results.json record, in their written order.
LEGACY_RECORD = T.StructType(
    [
        T.StructField("repository_url", T.StringType()),
        T.StructField("numberOfLines", T.LongType()),
        T.StructField("libraries", T.StringType()),
        T.StructField("nestingFactor", T.DoubleType()),
        T.StructField("codeDuplication", T.DoubleType()),
        T.StructField("averageParameters", T.DoubleType()),
        T.StructField("averageVariables", T.DoubleType()),
    ]
)

# One measured repository: the legacy record plus two diagnostic columns.
REPO_REPORT = T.StructType(
    LEGACY_RECORD.fields
    + [
        T.StructField("malformed_import_lines", T.LongType()),
        T.StructField("fetch_error", T.StringType()),
    ]
)

REPORT_METRICS = [f.name for f in REPO_REPORT.fields if f.name != "repository_url"]

# Stored results keyed by repository key, as merged from legacy logs or upserted.
STORED_RESULTS = T.StructType(
    [T.StructField("repo_key", T.StringType())]
    + LEGACY_RECORD.fields
    + [T.StructField("source", T.StringType())]
)

QUARANTINE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("position", T.LongType()),
        T.StructField("raw", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
