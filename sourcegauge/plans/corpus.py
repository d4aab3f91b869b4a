"""The derived frames of one tables folder, built once and shared by the jobs.

Every frame is a lazy plan over the raw tables; until a job writes or collects, only
fetched files are counted and the ids of current fetches stored. A pipeline that runs several metric jobs over one corpus
calls ``materialise_lines`` once, so later jobs read the written line table
instead of recomputing the decoding, splitting and windows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sourcegauge.operators import lines as L
from sourcegauge.operators import metrics as M
from sourcegauge.operators import snapshots as S
from sourcegauge.sources import intake as I
from sourcegauge.sources import legacy
from sourcegauge.sources import tables


class Corpus:
    """Lazily derived frames over the raw tables stored in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, repo_files: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._repo_files = repo_files

    # raw tables
    @cached_property
    def repo_files(self) -> DataFrame:
        return self._repo_files if self._repo_files is not None else tables.repo_files(self.spark, self.tables_dir)

    @cached_property
    def url_messages(self) -> DataFrame:
        return tables.url_messages(self.spark, self.tables_dir)

    @cached_property
    def url_list(self) -> DataFrame:
        return tables.url_list(self.spark, self.tables_dir)

    @cached_property
    def result_log(self) -> DataFrame:
        return tables.result_log(self.spark, self.tables_dir)

    # snapshots and the line model
    @cached_property
    def file_tasks(self) -> int:
        return S.file_tasks(self.repo_files)

    @cached_property
    def snapshot(self) -> DataFrame:
        return S.latest_snapshot_files(self.repo_files, self.file_tasks)

    @cached_property
    def python_files(self) -> DataFrame:
        return S.python_files(self.snapshot)

    @cached_property
    def repositories(self) -> DataFrame:
        return S.repositories(self.snapshot)

    @cached_property
    def lines(self) -> DataFrame:
        return L.split_source_lines(self.python_files)

    @cached_property
    def features(self) -> DataFrame:
        return L.line_features(self.lines)

    @cached_property
    def measures(self) -> DataFrame:
        return M.repo_measures(self.features, self.repositories, self.file_tasks)

    @cached_property
    def report(self) -> DataFrame:
        return M.repo_report(self.measures)

    @cached_property
    def libraries(self) -> DataFrame:
        return M.repo_libraries(self.features, self.repositories)

    # intake
    @cached_property
    def parsed_list(self) -> DataFrame:
        return I.parse_url_list(self.url_list)

    @cached_property
    def listed(self) -> DataFrame:
        return I.read_url_list(self.url_list)

    @cached_property
    def stream_urls(self) -> DataFrame:
        return I.read_url_stream(self.url_messages)

    @cached_property
    def legacy_records(self) -> DataFrame:
        return legacy.read_legacy_results(self.result_log)

    @cached_property
    def stored(self) -> DataFrame:
        return legacy.merge_instance_results(self.legacy_records)

    @cached_property
    def done_keys(self) -> DataFrame:
        from sourcegauge.operators.intake import stored_keys

        return stored_keys(self.legacy_records)

    def materialise_lines(self, folder: str) -> DataFrame:
        """Write the line table as Parquet under ``folder``, partitioned by
        ``line_class``, and use it from then on.

        Written after the file-level shuffle, so each output file holds whole
        source files; jobs that need one class (code lines for lines of code
        and duplication, say) read only that partition, and no job recomputes
        the windows.
        """
        self.features.write.mode("overwrite").partitionBy("line_class").parquet(folder)
        written = self.spark.read.parquet(folder).select(*self.features.columns)
        self.__dict__["features"] = written
        for name in ("measures", "report", "libraries"):
            self.__dict__.pop(name, None)
        return written
