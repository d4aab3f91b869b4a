"""The line model: Python files decoded and split into numbered physical lines,
with every per-line feature the metrics need.

Line rules (column 0 only decides):

* a line starting with three double quotes is a fence and toggles the file's
  docstring flag; the flag starts off in every file;
* a line starting with ``#`` is a comment, even inside a docstring;
* a line inside a docstring is docstring text;
* a line of nothing but characters up to U+0020 is blank;
* every other line is code, including indented comments and indented quotes.

Two features carry state from line to line within a file and are running
window aggregates over ``(repository_url, path)`` ordered by ``line_no``: the
docstring flag (parity of the fences so far) and the nesting anchor (the indent
of the file's first indented loop). The input is expected hash-partitioned by
those two columns (``latest_snapshot_files`` does it), so the windows and the
per-file aggregates add no shuffle, and a repository with many files is spread
across partitions rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcegauge.functions import text

FILE_KEYS = ["repository_url", "path"]
LINE_KEYS = ["repository_url", "path", "line_no"]

LINE_CLASSES = ("fence", "comment", "docstring", "blank", "code")


def _file_window():
    return Window.partitionBy(*FILE_KEYS).orderBy("line_no")


def split_source_lines(python_files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per physical line: ``repository_url, path, line_no, line``, plus
    the file columns named in ``carry``.

    Content is decoded as UTF-8 with invalid sequences replaced, and split at
    LF, CR and CR LF; a final terminator adds no line. An empty file yields one
    row with null ``line_no`` and ``line`` so that it still counts as a file.
    """
    lines = text.split_physical_lines(text.decode_utf8("content"))
    split = python_files.select(*FILE_KEYS, *carry, lines.alias("__lines"))
    exploded = split.select(*FILE_KEYS, *carry, F.posexplode_outer("__lines").alias("pos", "line"))
    return exploded.select(*FILE_KEYS, *carry, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def only_lines(df: DataFrame) -> DataFrame:
    """Drop the placeholder rows of empty files."""
    return df.where(F.col("line_no").isNotNull())


def docstring_state(lines: DataFrame) -> DataFrame:
    """Adds ``is_fence`` and ``in_docstring`` (the flag after this line's own toggle)."""
    fence = text.is_fence("line")
    running = F.sum(fence.cast("int")).over(_file_window().rowsBetween(Window.unboundedPreceding, 0))
    return lines.withColumn("is_fence", fence).withColumn("in_docstring", (running % 2) == 1)


def line_class_expr():
    return (
        F.when(F.col("is_fence"), F.lit("fence"))
        .when(text.is_comment("line"), F.lit("comment"))
        .when(F.col("in_docstring"), F.lit("docstring"))
        .when(text.is_blank("line"), F.lit("blank"))
        .otherwise(F.lit("code"))
    )


def line_features(lines: DataFrame) -> DataFrame:
    """One wide row per line (empty-file placeholders kept, with null features).

    Columns: ``repository_url, path, line_no, line, line_class, in_docstring,
    indent, token, malformed, param_count, n_assign, is_loop, counted``.
    ``token``/``malformed`` are only set on import lines, ``param_count`` only on
    def lines, and ``counted`` is true for loop lines the nesting rule accepts.
    """
    w_prev = _file_window().rowsBetween(Window.unboundedPreceding, -1)
    with_state = docstring_state(lines)
    is_line = F.col("line_no").isNotNull()
    classed = with_state.select(
        *LINE_KEYS,
        "line",
        "in_docstring",
        F.when(is_line, line_class_expr()).alias("line_class"),
        text.indent("line").alias("indent"),
        text.trimmed("line").alias("trimmed"),
    )
    is_code = F.col("line_class") == F.lit("code")
    is_import = is_code & text.starts_import("trimmed")
    is_loop = F.when(is_line, is_code & text.starts_loop("trimmed"))
    featured = classed.select(
        *LINE_KEYS,
        "line",
        "line_class",
        "in_docstring",
        "indent",
        F.when(is_import, text.import_token("line")).alias("token"),
        F.when(is_line, is_import & text.import_malformed("line")).alias("malformed"),
        F.when(text.is_def_line("line"), text.param_count("line")).alias("param_count"),
        F.when(is_line, text.assignment_count("line")).alias("n_assign"),
        is_loop.alias("is_loop"),
    )
    anchor = F.first(F.when(F.col("is_loop") & (F.col("indent") > 0), F.col("indent")), ignorenulls=True).over(w_prev)
    counted = F.col("is_loop") & (anchor.isNull() | (F.col("indent") > anchor))
    return featured.withColumn("counted", F.when(is_line, counted)).withColumn("anchor", F.when(F.col("is_loop"), anchor))


def feature_columns(features: DataFrame) -> DataFrame:
    """The published columns of the line table, in order."""
    return features.select(
        *LINE_KEYS,
        "line",
        "line_class",
        "in_docstring",
        "indent",
        "token",
        "malformed",
        "param_count",
        "n_assign",
        "is_loop",
        "counted",
    )


# --- Selections over the line model -------------------------------------------------


def line_classes(features: DataFrame) -> DataFrame:
    return only_lines(features).select(*LINE_KEYS, "line_class")


def line_indent(lines: DataFrame) -> DataFrame:
    return only_lines(lines).select(
        *LINE_KEYS,
        text.indent("line").alias("indent"),
        text.stripped("line").alias("stripped"),
        text.trimmed("line").alias("trimmed"),
    )


def comment_lines(lines: DataFrame) -> DataFrame:
    return only_lines(lines).where(text.is_comment("line")).select(*LINE_KEYS, "line")


def blank_lines(lines: DataFrame) -> DataFrame:
    return only_lines(lines).where(text.is_blank("line")).select(*LINE_KEYS, "line")


def def_lines(lines: DataFrame) -> DataFrame:
    return only_lines(lines).where(text.is_def_line("line")).select(*LINE_KEYS, "line")


def param_counts(lines: DataFrame) -> DataFrame:
    return (
        only_lines(lines)
        .where(text.is_def_line("line"))
        .select(*LINE_KEYS, text.param_count("line").alias("param_count"))
    )


def assignment_counts(lines: DataFrame) -> DataFrame:
    return only_lines(lines).select(*LINE_KEYS, text.assignment_count("line").alias("n_assign"))


def code_lines(features: DataFrame) -> DataFrame:
    return features.where(F.col("line_class") == "code").select(*LINE_KEYS, "line")


def import_lines(features: DataFrame) -> DataFrame:
    is_import = (F.col("line_class") == "code") & text.starts_import(text.trimmed("line"))
    return features.where(is_import).select(*LINE_KEYS, "line")


def import_tokens(features: DataFrame) -> DataFrame:
    is_import = (F.col("line_class") == "code") & text.starts_import(text.trimmed("line"))
    return features.where(is_import).select(*LINE_KEYS, "token", "malformed")


def malformed_import_lines(features: DataFrame) -> DataFrame:
    return features.where(F.col("malformed")).select(*LINE_KEYS, "line")


def loop_lines(features: DataFrame) -> DataFrame:
    return features.where(F.col("is_loop")).select(*LINE_KEYS, "indent", "line")


def nested_loop_marks(features: DataFrame) -> DataFrame:
    return features.where(F.col("is_loop")).select(*LINE_KEYS, "indent", "anchor", "counted")


def undecodable_files(python_files: DataFrame) -> DataFrame:
    """Python files whose bytes are not valid UTF-8, with the number of maximal
    invalid subparts and the byte offset of the first.

    The validity test is a native expression; only the (rare) invalid files are
    passed, in Arrow batches, to a Python decoder that counts the subparts.
    """
    from sourcegauge.functions.utf8 import invalid_utf8_stats

    bad = python_files.where(F.col("content").isNotNull() & ~text.is_valid_utf8("content"))
    stats = invalid_utf8_stats(F.col("content"))
    return bad.select(
        *FILE_KEYS,
        F.length("content").cast("long").alias("size_bytes"),
        stats.alias("s"),
    ).select(*FILE_KEYS, "size_bytes", F.col("s.bad_sequences").alias("bad_sequences"), F.col("s.first_bad_offset").alias("first_bad_offset"))
