"""Legacy ``results.json`` lines: one JSON object and a trailing comma per line,
appended by single-machine workers and collected by a log shipper.

Lines are parsed with an explicit schema. A line is good when, after trailing
white space and then one trailing comma are removed, it is one complete JSON
object whose ``repository_url`` is a JSON string. ``NaN`` duplication, quoted
or bare, becomes null; a field of the wrong type becomes null on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sourcegauge import schemas
from sourcegauge.functions import text

_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}

# Every record field read as text: any well-formed object parses, whatever its
# value types, so a non-null corrupt column means the text is not whole JSON.
_AS_TEXT = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in schemas.LEGACY_RECORD.fields]
    + [T.StructField(_CORRUPT, T.StringType())]
)
_TYPED = T.StructType(list(schemas.LEGACY_RECORD.fields))


def _body(line) -> F.Column:
    return F.regexp_replace(F.regexp_replace(line, r"\s+\z", ""), r",\z", "")


def parse_legacy_lines(result_log: DataFrame) -> DataFrame:
    """Each distinct log row with ``good`` and its typed record columns."""
    rows = result_log.dropDuplicates(["instance", "line_no"])
    body = _body(F.col("line"))
    loose = F.from_json(body, _AS_TEXT, _JSON_OPTIONS)
    typed = F.from_json(body, _TYPED, {"allowNonNumericNumbers": "true"})
    # The parser ignores what follows a value, so the body is read inside an object
    # and inside a list: only a single JSON value fits both. Its own URL field must
    # be a string. The strict parser has no bare NaN.
    strict = F.regexp_replace(body, r":\s*NaN\s*(?=[,}])", ":null")
    inside = F.try_parse_json(F.concat(F.lit('{"record":'), strict, F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), strict, F.lit("]")))
    url_type = F.schema_of_variant(F.try_variant_get(inside, "$.record.repository_url", "variant"))
    url_is_string = (url_type == "STRING") & listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    parsed = rows.select(
        "instance", "line_no", "shipped_at", "line", loose.alias("l"), typed.alias("t"), body.alias("body"), url_is_string.alias("u")
    )
    good = (
        F.col("l").isNotNull()
        & F.col("l." + _CORRUPT).isNull()
        & F.col("body").rlike(r"^\s*\{")
        & F.col("body").rlike(r"\}\s*\z")
        & F.col("l.repository_url").isNotNull()
        & F.col("u")
    )
    dup = F.col("t.codeDuplication")
    return parsed.select(
        "instance",
        "line_no",
        "shipped_at",
        "line",
        F.coalesce(good, F.lit(False)).alias("good"),
        F.col("t.repository_url").alias("repository_url"),
        F.col("t.numberOfLines").alias("numberOfLines"),
        F.col("t.libraries").alias("libraries"),
        F.col("t.nestingFactor").alias("nestingFactor"),
        F.when(~F.isnan(dup), dup).alias("codeDuplication"),
        F.col("t.averageParameters").alias("averageParameters"),
        F.col("t.averageVariables").alias("averageVariables"),
    )


RECORD_COLUMNS = [f.name for f in schemas.LEGACY_RECORD.fields]


def read_legacy_results(result_log: DataFrame) -> DataFrame:
    """Typed records of the good lines, with ``instance, line_no, shipped_at``."""
    parsed = parse_legacy_lines(result_log)
    return parsed.where("good").select("instance", "line_no", "shipped_at", *RECORD_COLUMNS)


def legacy_quarantine(result_log: DataFrame) -> DataFrame:
    """Lines that are not whole records: ``instance, line_no, line``."""
    return parse_legacy_lines(result_log).where(~F.col("good")).select("instance", "line_no", "line")


def merge_instance_results(records: DataFrame) -> DataFrame:
    """One stored record per repository key, the earliest shipped line winning.

    Ties go to the instance name, then the smaller line number. A grouped min
    over a struct keeps this a map-side-combined aggregate.
    """
    keyed = records.withColumn("repo_key", text.repo_key(F.col("repository_url"))).where(F.col("repo_key") != F.lit(""))
    winner = F.min(F.struct("shipped_at", "instance", "line_no", *RECORD_COLUMNS))
    merged = keyed.groupBy("repo_key").agg(
        winner.alias("w"), F.count(F.lit(1)).alias("n_records"), F.count_distinct("instance").alias("n_instances")
    )
    return merged.select(
        "repo_key",
        *[F.col("w." + c).alias(c) for c in RECORD_COLUMNS],
        F.col("w.instance").alias("instance"),
        F.col("w.line_no").alias("line_no"),
        F.col("w.shipped_at").alias("shipped_at"),
        "n_records",
        "n_instances",
    )
