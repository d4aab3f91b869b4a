"""Ready-to-run jobs over a folder of raw tables.

Each function takes a session and the folder holding ``url_messages``,
``url_list``, ``repo_files`` and ``result_log`` (Parquet) and returns the job's
result as a DataFrame. Jobs whose purpose is to write (sinks, quarantines,
stored tables, streams) write into a fresh folder under the session's
checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcegauge import schemas
from sourcegauge.operators import intake as IN
from sourcegauge.operators import lines as L
from sourcegauge.operators import metrics as M
from sourcegauge.operators import snapshots as S
from sourcegauge.plans.corpus import Corpus
from sourcegauge.sources import intake as I
from sourcegauge.sources import legacy


# --- snapshots -------------------------------------------------------------------


def latest_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return c.snapshot.select("fetch_id", "repository_url", "fetched_at", "path", "content", "fetch_error")


def python_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).python_files.select("repository_url", "path", "content")


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return S.fetch_failures(c.repo_files, c.snapshot)


def repo_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return S.repo_inventory(c.repo_files, c.snapshot)


def file_extension_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.file_extension_counts(Corpus(spark, tables_dir).snapshot)


def changed_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.changed_repos(Corpus(spark, tables_dir).repo_files)


# --- the line model ----------------------------------------------------------------


def split_source_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).lines


def docstring_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = L.docstring_state(Corpus(spark, tables_dir).lines)
    return L.only_lines(lines).select(*L.LINE_KEYS, "is_fence", "in_docstring")


def line_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.line_classes(Corpus(spark, tables_dir).features)


def line_indent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.line_indent(Corpus(spark, tables_dir).lines)


def comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.comment_lines(Corpus(spark, tables_dir).lines)


def blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.blank_lines(Corpus(spark, tables_dir).lines)


def code_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.code_lines(Corpus(spark, tables_dir).features)


def def_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.def_lines(Corpus(spark, tables_dir).lines)


def param_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.param_counts(Corpus(spark, tables_dir).lines)


def assignment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.assignment_counts(Corpus(spark, tables_dir).lines)


def import_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.import_lines(Corpus(spark, tables_dir).features)


def import_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.import_tokens(Corpus(spark, tables_dir).features)


def loop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.loop_lines(Corpus(spark, tables_dir).features)


def nested_loop_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.nested_loop_marks(Corpus(spark, tables_dir).features)


def undecodable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.plans.outputs import write_and_read

    report = L.undecodable_files(Corpus(spark, tables_dir).python_files)
    return write_and_read(spark, report, "undecodable_files")


def malformed_import_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.plans.outputs import write_and_read

    rows = L.malformed_import_lines(Corpus(spark, tables_dir).features)
    return write_and_read(spark, rows, "malformed_import_lines")


def line_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.session import new_run_folder

    c = Corpus(spark, tables_dir)
    # The written table keeps empty-file placeholder rows (they count files);
    # the job's rows are the physical lines.
    written = c.materialise_lines(new_run_folder(spark, "line_features"))
    return L.feature_columns(L.only_lines(written))


# --- per-file and per-repository metrics ---------------------------------------------


def file_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.file_metrics(Corpus(spark, tables_dir).features)


def file_nesting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.file_nesting(Corpus(spark, tables_dir).features)


def lines_of_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).measures.select("repository_url", "number_of_lines")


def nesting_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).measures.select("repository_url", "nesting_factor")


def code_duplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).measures.select(
        "repository_url", F.col("number_of_lines").alias("n_code_lines"), "n_distinct", "code_duplication"
    )


def average_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).measures.select("repository_url", "n_samples", "average_parameters")


def average_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).measures.select(
        "repository_url", F.col("physical_lines").alias("n_lines"), "average_variables"
    )


def repo_libraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).libraries


def repo_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).report


def line_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.line_class_counts(Corpus(spark, tables_dir).measures)


# --- intake ------------------------------------------------------------------------


def read_url_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).stream_urls


def read_url_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).listed


def repo_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IN.repo_keys(Corpus(spark, tables_dir).listed).select("seq", "repository_url", "repo_key")


def dedup_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IN.dedup_urls(Corpus(spark, tables_dir).listed)


def unseen_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return IN.unseen_repos(IN.dedup_urls(c.listed), c.done_keys)


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IN.key_collisions(Corpus(spark, tables_dir).listed)


def skipped_url_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return IN.skipped_url_audit(c.listed, c.done_keys)


def sample_url_list(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    return IN.sample_url_list(IN.dedup_urls(Corpus(spark, tables_dir).listed), fraction, seed)


def top_requested_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IN.top_requested_keys(Corpus(spark, tables_dir).stream_urls)


def publish_url_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward the uploaded list to a new queue table."""
    from sourcegauge.session import new_run_folder
    from sourcegauge.sinks.publishing import publish_url_batches as publish

    return publish(spark, Corpus(spark, tables_dir).listed, new_run_folder(spark, "url-queue"), "list")


def url_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.plans.outputs import write_and_read

    c = Corpus(spark, tables_dir)
    decoded = I.decode_queue_records(c.url_messages.dropDuplicates(["partition", "offset"]))
    return write_and_read(spark, IN.url_quarantine(decoded, c.parsed_list), "url_quarantine")


# --- legacy results ------------------------------------------------------------------


def read_legacy_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.plans.outputs import write_and_read

    c = Corpus(spark, tables_dir)
    write_and_read(spark, legacy.legacy_quarantine(c.result_log), "legacy_quarantine")
    return c.legacy_records


def merge_instance_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.plans.outputs import write_and_read

    return write_and_read(spark, Corpus(spark, tables_dir).stored, "stored_results")


# --- corpus-wide analyses --------------------------------------------------------------


def library_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.libraries import library_usage as usage

    return usage(Corpus(spark, tables_dir).features)


def top_libraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators import libraries as LB

    return LB.top_libraries(LB.library_usage(Corpus(spark, tables_dir).features))


def library_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.libraries import library_cooccurrence as cooc

    return cooc(Corpus(spark, tables_dir).features)


def frequent_library_sets(spark: SparkSession, tables_dir: str, min_support: float = 0.2, max_items: int = 3) -> DataFrame:
    from sourcegauge.operators.libraries import frequent_library_sets as fls

    return fls(Corpus(spark, tables_dir).features, min_support, max_items)


def cross_repo_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.duplicates import cross_repo_duplicate_lines as cross

    return cross(Corpus(spark, tables_dir).features)


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.duplicates import duplicate_files as dup

    return dup(Corpus(spark, tables_dir).python_files)


def near_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.duplicates import near_duplicate_files as near

    return near(Corpus(spark, tables_dir).python_files)


def fork_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.duplicates import fork_families as forks

    return forks(Corpus(spark, tables_dir).python_files)


def block_duplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.duplicates import block_duplication as blocks

    c = Corpus(spark, tables_dir)
    return blocks(c.features, c.repositories)


def external_libraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.packages import external_libraries as external

    c = Corpus(spark, tables_dir)
    return external(c.features, c.python_files, c.repositories)


def dependency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.packages import dependency_audit as audit

    c = Corpus(spark, tables_dir)
    return audit(c.features, c.python_files, c.snapshot)


def function_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.callables import function_report as functions

    return functions(Corpus(spark, tables_dir).features)


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.summary import corpus_summary as summary

    c = Corpus(spark, tables_dir)
    return summary(c.measures, c.features)


def top_repos_by_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.summary import top_repos_by_lines as top

    return top(Corpus(spark, tables_dir).report)


def parameter_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.summary import parameter_histogram as hist

    return hist(Corpus(spark, tables_dir).features)


def metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.summary import metric_quantiles as mq

    return mq(Corpus(spark, tables_dir).report)


def approx_library_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.summary import approx_library_counts as alc

    return alc(Corpus(spark, tables_dir).features)


def approx_distinct_code_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.summary import approx_distinct_code_lines as adc

    return adc(Corpus(spark, tables_dir).features)


def approx_code_duplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.summary import approx_code_duplication as acd

    c = Corpus(spark, tables_dir)
    return acd(c.features, c.repositories)


# --- sinks and whole jobs ------------------------------------------------------------


def write_results_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.session import new_run_folder
    from sourcegauge.sinks.results import append_jsonl

    folder = new_run_folder(spark, "results")
    return append_jsonl(Corpus(spark, tables_dir).report, folder, batch_id=0)


def write_results_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.session import new_run_folder
    from sourcegauge.sinks.results import write_legacy

    folder = new_run_folder(spark, "results-legacy")
    write_legacy(Corpus(spark, tables_dir).report, folder)
    record = F.expr("substring(line, 1, length(line) - 1)")
    written = spark.read.schema("line string").text(folder)
    return written.select(F.get_json_object(record, "$.repository_url").alias("repository_url"), "line")


def _stored_table(spark: SparkSession, c: Corpus) -> str:
    from sourcegauge.session import new_run_folder
    from sourcegauge.sinks.results import stored_from_merged

    folder = new_run_folder(spark, "stored-results")
    stored_from_merged(c.stored).write.parquet(folder)
    return folder


def upsert_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.sinks import results as R

    c = Corpus(spark, tables_dir)
    table = _stored_table(spark, c)
    merged = R.upsert_results(spark, R.keyed(c.report), table)
    return merged.select("repo_key", *R.LEGACY_FIELDS, "source")


def legacy_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.plans.batch import legacy_comparison as compare

    c = Corpus(spark, tables_dir)
    return compare(c.stored, c.report)


def repo_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.plans.batch import repo_report_batch as batch
    from sourcegauge.session import new_run_folder

    c = Corpus(spark, tables_dir)
    results = new_run_folder(spark, "results")
    quarantine = new_run_folder(spark, "quarantine")
    return batch(spark, c.url_list, c.result_log, c.repo_files, results, quarantine, batch_id=1)


def refresh_changed_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.plans.batch import refresh_changed_repos as refresh
    from sourcegauge.sinks import results as R

    c = Corpus(spark, tables_dir)
    table = _stored_table(spark, c)
    # Taken before any file is read, so a fetch that lands meanwhile counts as newer.
    started = F.lit(datetime.now(timezone.utc))
    due = refresh(spark, R.read_stored(spark, table), c.repo_files)
    from sourcegauge.plans.outputs import write_and_read

    due = write_and_read(spark, due, "refresh-due")
    R.upsert_results(spark, due.select("repo_key", *R.LEGACY_FIELDS), table, written_at=started)
    return due


# --- fetching ----------------------------------------------------------------------------


def fetch_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch and measure every unseen repository of the uploaded list and append its record."""
    from sourcegauge.plans.batch import fetch_report_batch
    from sourcegauge.session import new_run_folder

    c = Corpus(spark, tables_dir)
    folders = [new_run_folder(spark, name) for name in ("fetched-files", "results", "quarantine")]
    return fetch_report_batch(spark, c.url_list, c.result_log, *folders, batch_id=1)


def fetch_repos(
    spark: SparkSession, tables_dir: str, branch: str | None = "master", stall_s: float = 600
) -> DataFrame:
    """Clone every unseen repository of the uploaded list and store its files.

    The fetched rows are written once to a table (every read of the fetch frame
    would clone again) and returned read back.
    """
    from sourcegauge.plans.outputs import write_and_read
    from sourcegauge.sources.checkouts import fetch_repos as fetch

    c = Corpus(spark, tables_dir)
    unseen = IN.unseen_repos(IN.dedup_urls(c.listed), c.done_keys)
    fetched = write_and_read(spark, fetch(unseen.select("repository_url"), branch=branch, stall_s=stall_s), "fetched_files")
    # A fetch without files has no row here unless it failed.
    return fetched.where("path is not null or fetch_error is not null").select(*schemas.REPO_FILES.names)


# --- module and host views -------------------------------------------------------------------


def module_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.modules import module_usage as usage

    return usage(Corpus(spark, tables_dir).features)


def host_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators.modules import host_summary as hosts

    return hosts(Corpus(spark, tables_dir).measures)


def repo_report_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records by host, owner and name; listed URLs without these parts are quarantined."""
    from sourcegauge.functions.text import repo_place
    from sourcegauge.plans.batch import report_by_host
    from sourcegauge.plans.outputs import write_and_read

    c = Corpus(spark, tables_dir)
    write_and_read(spark, c.listed.where(repo_place("repository_url").isNull()), "urls-without-place")
    return report_by_host(c.listed, c.repositories, c.report)


# --- over all fetches and families ---------------------------------------------------------------


def repo_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.plans.history import repo_history as history
    from sourcegauge.session import new_run_folder

    return history(spark, Corpus(spark, tables_dir).repo_files, new_run_folder(spark, "history"), "1")


def library_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.plans.history import library_trends as trends
    from sourcegauge.session import new_run_folder

    return trends(spark, Corpus(spark, tables_dir).repo_files, new_run_folder(spark, "history"), "1")


def fork_family_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sourcegauge.operators import duplicates as D
    from sourcegauge.plans.outputs import write_and_read

    c = Corpus(spark, tables_dir)
    families = write_and_read(spark, D.fork_families(c.python_files), "fork-families")
    return D.fork_family_report(families, c.python_files, c.report)
