"""Readers for the raw tables, always with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sourcegauge import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table (``url_messages``, ``url_list``, ``repo_files`` or ``result_log``)
    stored as Parquet under ``tables_dir``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def repo_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "repo_files")


def url_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "url_messages")


def url_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "url_list")


def result_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_log")
