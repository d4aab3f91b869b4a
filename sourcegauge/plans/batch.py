"""Whole batch jobs: list intake to appended records, and incremental refresh.

Measuring is restricted to the repositories a run needs: the URLs to measure
are semi-joined into ``repo_files`` before the snapshot is picked, so the file
shuffle and the line model only see those repositories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcegauge import schemas
from sourcegauge.functions import text
from sourcegauge.operators import intake as IN
from sourcegauge.plans.corpus import Corpus
from sourcegauge.plans.fetching import fetch_once
from sourcegauge.plans.outputs import write_once
from sourcegauge.sinks import results as R
from sourcegauge.sources import intake as I
from sourcegauge.session import cut_lineage
from sourcegauge.sources import legacy

REPORT_COLUMNS = [f.name for f in schemas.REPO_REPORT.fields]


def zero_report(urls: DataFrame) -> DataFrame:
    """The record of a URL without fetched files."""
    return urls.select(
        "repository_url",
        F.lit(0).cast("long").alias("numberOfLines"),
        F.lit("[]").alias("libraries"),
        F.lit(0.0).alias("nestingFactor"),
        F.lit(None).cast("double").alias("codeDuplication"),
        F.lit(0.0).alias("averageParameters"),
        F.lit(0.0).alias("averageVariables"),
        F.lit(0).cast("long").alias("malformed_import_lines"),
        F.lit(None).cast("string").alias("fetch_error"),
    )


def or_zero(joined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Report rows, those without ``measured`` replaced by the zero record; columns in ``keep`` stay."""
    zero = {"numberOfLines": 0, "libraries": "[]", "nestingFactor": 0.0, "averageParameters": 0.0, "averageVariables": 0.0, "malformed_import_lines": 0}
    return joined.select(
        *keep,
        *(F.when(F.col("measured"), F.col(c)).otherwise(F.lit(zero[c])).alias(c) if c in zero else F.col(c) for c in REPORT_COLUMNS)
    )


def measure_urls(spark: SparkSession, repo_files: DataFrame, urls: DataFrame) -> DataFrame:
    """Report rows for exactly the URLs of ``urls`` (column ``repository_url``);
    a URL without rows in ``repo_files`` gets the zero record."""
    wanted = urls.select("repository_url").distinct()
    subset = repo_files.join(wanted, "repository_url", "left_semi")
    measured = Corpus(spark, "", repo_files=subset).report
    fetched = subset.select("repository_url").distinct()
    missing = zero_report(urls.select("repository_url").distinct().join(fetched, "repository_url", "left_anti"))
    return measured.unionByName(missing)


def new_urls(
    spark: SparkSession,
    url_list: DataFrame,
    result_log: DataFrame,
    results_folder: str,
    quarantine_folder: str,
    batch_id: str | int,
) -> DataFrame:
    """One listed URL per repository key without stored results (legacy logs and
    earlier batches). Rejected lines go to the batch's quarantine."""
    parsed = I.parse_url_list(url_list)
    IN.list_rejects(parsed).write.mode("overwrite").parquet(R.batch_folder(quarantine_folder, batch_id))
    listed = I.read_url_list(url_list)
    legacy_keys = IN.stored_keys(legacy.read_legacy_results(result_log))
    own_keys = IN.stored_keys(_earlier_batches(spark, results_folder, batch_id))
    done = legacy_keys.unionByName(own_keys).distinct()
    # Read by the measuring (or fetching) and by the output.
    return cut_lineage(IN.unseen_repos(IN.dedup_urls(listed), done))


def append_records(
    spark: SparkSession, unseen: DataFrame, repo_files: DataFrame, results_folder: str, batch_id: str | int
) -> DataFrame:
    """Measure the URLs of ``unseen`` and append their records as batch ``batch_id``."""
    report = measure_urls(spark, repo_files, unseen)
    records = unseen.select("repository_url").join(report, "repository_url", "left")
    appended = R.append_jsonl(records.select(*REPORT_COLUMNS), results_folder, batch_id)
    return appended.select(text.repo_key(F.col("repository_url")).alias("repo_key"), *REPORT_COLUMNS)


def repo_report_batch(
    spark: SparkSession,
    url_list: DataFrame,
    result_log: DataFrame,
    repo_files: DataFrame,
    results_folder: str,
    quarantine_folder: str,
    batch_id: str | int,
) -> DataFrame:
    """Read the list, quarantine rejected lines, deduplicate, skip keys with stored
    results, measure the rest from ``repo_files`` and append their records as
    batch ``batch_id``. Returns the appended records with ``repo_key``."""
    unseen = new_urls(spark, url_list, result_log, results_folder, quarantine_folder, batch_id)
    return append_records(spark, unseen, repo_files, results_folder, batch_id)


def fetch_report_batch(
    spark: SparkSession,
    url_list: DataFrame,
    result_log: DataFrame,
    files_folder: str,
    results_folder: str,
    quarantine_folder: str,
    batch_id: str | int,
    **fetch_options,
) -> DataFrame:
    """From listed URLs to appended records in one run: like ``repo_report_batch``,
    but every new repository is fetched first.

    The chosen URLs and their Python files are kept as batch ``batch_id`` of
    ``files_folder``, so a batch that is started again fetches only what it had not
    finished. A URL that cannot be fetched gets a record with the error and zero figures,
    and is not fetched again by later batches. ``fetch_options`` go to ``fetch_repos``.
    """
    folder = R.batch_folder(files_folder, batch_id)
    unseen = write_once(
        spark, f"{folder}/urls", lambda: new_urls(spark, url_list, result_log, results_folder, quarantine_folder, batch_id)
    )
    files = fetch_once(spark, unseen, f"{folder}/files", suffix=".py", **fetch_options)
    return append_records(spark, unseen, files, results_folder, batch_id)


def _earlier_batches(spark: SparkSession, results_folder: str, batch_id: str | int) -> DataFrame:
    """Records of every batch but ``batch_id`` (so a retried batch is not its own stored result)."""
    rows = R.read_results(spark, results_folder)
    if "batch" in rows.columns:
        return rows.where(F.col("batch").cast("string") != F.lit(str(batch_id)))
    return rows


def refresh_changed_repos(
    spark: SparkSession, stored_table: DataFrame, repo_files: DataFrame
) -> DataFrame:
    """Keyed report rows of repositories that are new or were fetched after their
    stored record was written; the smallest due URL wins per key."""
    corpus = Corpus(spark, "", repo_files=repo_files)
    current = corpus.repositories.select("repository_url", "fetched_at")
    keyed = IN.repo_keys(current).where(F.col("repo_key") != F.lit(""))
    stored = stored_table.select("repo_key", F.col("written_at").alias("stored_at"))
    due = keyed.join(stored, "repo_key", "left").where(
        F.col("stored_at").isNull() | (F.col("fetched_at") > F.col("stored_at"))
    )
    winners = cut_lineage(due.groupBy("repo_key").agg(F.min("repository_url").alias("repository_url")))
    report = measure_urls(spark, repo_files, winners)
    return winners.join(report, "repository_url").select("repo_key", *REPORT_COLUMNS)


def report_by_host(listed: DataFrame, repositories: DataFrame, report: DataFrame) -> DataFrame:
    """The record of every listed repository by host, owner and name, so that none hides another of its name.

    A repository is found under any spelling of its URL; its newest fetch counts. One that
    was never fetched has the zero record. URLs without these parts are left out.
    """
    place = text.repo_place("repository_url").alias("place")
    first = listed.select(place, F.struct("seq", "repository_url").alias("listed")).where("place is not null")
    first = first.groupBy("place").agg(F.min("listed").alias("listed"))
    order = F.struct((-F.unix_micros("fetched_at")).alias("age"), F.col("repository_url").alias("measured_url"))
    newest = repositories.select(place, order.alias("m")).where("place is not null").groupBy("place").agg(F.min("m").alias("m"))
    found = first.join(newest, "place", "left").select("place", F.col("listed.repository_url").alias("listed_url"), "m.measured_url")
    known = report.select(F.col("repository_url").alias("measured_url"), *REPORT_COLUMNS[1:], F.lit(True).alias("measured"))
    joined = found.join(known, "measured_url", "left").withColumn("repository_url", F.col("listed_url"))
    zero = or_zero(joined, keep=("place", "measured_url"))
    return zero.select("place.host", "place.owner", "place.name", "repository_url", "measured_url", *REPORT_COLUMNS[1:])


def legacy_comparison(stored: DataFrame, report: DataFrame) -> DataFrame:
    """Stored legacy records against freshly computed ones, per repository key."""
    new = R.keyed(report)
    s = stored.alias("s")
    n = new.alias("n")
    joined = s.join(n, "repo_key")

    def delta(c):
        return (F.col("n." + c) - F.col("s." + c)).cast("double")

    return joined.select(
        "repo_key",
        F.col("s.repository_url").alias("legacy_url"),
        F.col("n.repository_url").alias("new_url"),
        (F.col("n.numberOfLines") - F.col("s.numberOfLines")).cast("long").alias("lines_delta"),
        (F.col("n.libraries") == F.col("s.libraries")).alias("libraries_equal"),
        delta("nestingFactor").alias("nesting_delta"),
        delta("codeDuplication").alias("duplication_delta"),
        delta("averageParameters").alias("params_delta"),
        delta("averageVariables").alias("variables_delta"),
    )
