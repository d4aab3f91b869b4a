"""Imported modules parsed as Python reads them, next to the raw-token figure.

The libraries figure keeps the second space-separated piece of an import line
exactly as written (``import sys, re`` gives ``sys,``). This module parses the
statement instead: ``import a.b as c, d`` imports ``a.b`` and ``d``,
``from x.y import z`` imports from ``x.y``; relative imports (``from . import``)
name no top-level module. Every name is reduced to its top-level package, the
unit a dependency list uses.

Only complete statements count, so prose such as "from the server" in an
indented docstring names no module. Statements after ``;``, after a compound
header (``try: import json``) and over lines joined by a backslash are read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcegauge.functions import text
from sourcegauge.operators.lines import FILE_KEYS

GAP = r"[ \t\f]"
# A dotted Python name (Unicode letters allowed) and what may follow it in a list.
NAME_AS = rf"(?U)^[\w.]+({GAP}+as{GAP}+\w+)?\z"
BROKEN_NAME = r"(?U)(^|\.)(\d|\.|\s|\z)"
HEADER = (
    rf"^(?:(?:try|else|finally){GAP}*|(?:if|elif|for|while|with|except|def|class|async)\b.*):{GAP}*"
    rf"(?=(?:import|from){GAP})"
)


def _logical_lines(features: DataFrame) -> DataFrame:
    """Code lines that may import, as ``repository_url, path, line_no, statement``;
    lines joined by backslashes are one, numbered by the first.

    The windows use the line table's partitioning by file.
    """
    in_file = Window.partitionBy(*FILE_KEYS).orderBy("line_no")
    joins_next = F.col("line").endswith("\\")
    code = features.where("line_class = 'code'").select(*FILE_KEYS, "line_no", "line", joins_next.alias("joins_next"))
    # A line continues the one before only if no other line class lies between them.
    follows = (F.lag("line_no").over(in_file) == F.col("line_no") - 1) & F.lag("joins_next").over(in_file)
    marked = code.withColumn("continues", F.coalesce(follows, F.lit(False)))
    marked = marked.where(F.col("continues") | F.col("joins_next") | F.col("line").contains("import"))
    start = F.max(F.when(~F.col("continues"), F.col("line_no"))).over(in_file)
    pieces = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    whole = F.array_join(F.transform(pieces, lambda x: F.regexp_replace(x["line"], r"\\\z", " ")), "")
    return marked.withColumn("start", start).groupBy(*FILE_KEYS, F.col("start").alias("line_no")).agg(whole.alias("statement"))


def _listed_names(names) -> F.Column:
    """The names of a comma-separated list, none if a part is not a name."""
    parts = F.transform(F.split(names, ","), lambda part: F.btrim(part, F.lit(" \t\f")))
    complete = F.forall(parts, lambda part: part.rlike(NAME_AS) & ~F.regexp_substr(part, F.lit(r"(?U)^[\w.]+")).rlike(BROKEN_NAME))
    return F.when(complete, F.transform(parts, lambda part: F.regexp_substr(part, F.lit(r"(?U)^[\w.]+"))))


def imported_modules(features: DataFrame) -> DataFrame:
    """``repository_url, path, line_no, module, top_level`` for every module an
    import statement on a code line names."""
    # Strings and comments go first: they may hold ';', ':' and '#'.
    bare = F.regexp_replace(F.regexp_replace("statement", r"\\.", ""), "\"[^\"]*\"|'[^']*'", "0")
    bare = F.btrim(F.regexp_replace(bare, r"(?s)#.*", ""), F.lit(text.LOW_SET))
    simple = F.split(F.regexp_replace(bare, HEADER, ""), ";")
    rows = _logical_lines(features).select(*FILE_KEYS, "line_no", F.explode(simple).alias("s"))
    rows = rows.withColumn("s", F.btrim("s", F.lit(text.LOW_SET))).where(F.col("s").rlike(rf"^(import|from){GAP}"))
    origin = F.regexp_extract("s", rf"(?U)^from{GAP}+([\w.]+){GAP}+import\b", 1)
    taken = F.btrim(F.regexp_extract("s", rf"(?U)^from{GAP}+[\w.]+{GAP}+import\b(.*)\z", 1), F.lit(" \t\f"))
    # A list in brackets may go on over the next lines.
    imports_something = taken.startswith("(") | (taken == "*") | _listed_names(taken).isNotNull()
    from_module = F.when(imports_something & ~origin.rlike(BROKEN_NAME), F.array(origin))
    listed = _listed_names(F.regexp_replace("s", rf"^import{GAP}+", ""))
    names = F.when(F.col("s").startswith("from"), from_module).otherwise(listed)
    found = rows.select(*FILE_KEYS, "line_no", F.explode(names).alias("module"))
    return found.withColumn("top_level", F.substring_index("module", ".", 1))


def module_usage(features: DataFrame) -> DataFrame:
    """Per top-level module: repositories, files and import statements naming it."""
    mods = imported_modules(features).select("top_level", "repository_url", "path", "line_no").distinct()
    per_file = mods.groupBy("top_level", "repository_url", "path").agg(F.count(F.lit(1)).alias("n"))
    per_repo = per_file.groupBy("top_level", "repository_url").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_lines")
    )
    return per_repo.groupBy(F.col("top_level").alias("module")).agg(
        F.count(F.lit(1)).alias("n_repos"),
        F.sum("n_files").cast("long").alias("n_files"),
        F.sum("n_lines").cast("long").alias("n_lines"),
    )


def url_host(url) -> F.Column:
    """Lower-cased host of a repository URL: ``scheme://[user@]host[:port]/...`` or
    the scp form ``user@host:path``; empty when there is none."""
    u = F.btrim(url, F.lit(text.LOW_SET))
    with_scheme = F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/]*@)?([^/:?#]+)", 1)
    scp = F.regexp_extract(u, r"^[^@/:]+@([^/:]+):", 1)
    return F.lower(F.when(with_scheme != F.lit(""), with_scheme).otherwise(scp))


def host_summary(measures: DataFrame) -> DataFrame:
    """Per host of the measured repositories: counts, failures and mean figures."""
    return measures.groupBy(url_host(F.col("repository_url")).alias("host")).agg(
        F.count(F.lit(1)).alias("n_repos"),
        F.count_if(F.col("fetch_error").isNotNull()).alias("n_failed"),
        F.sum("python_files").cast("long").alias("n_python_files"),
        F.sum("number_of_lines").cast("long").alias("total_lines_of_code"),
        F.avg("nesting_factor").alias("mean_nesting_factor"),
        F.avg("code_duplication").alias("mean_code_duplication"),
        F.avg("average_parameters").alias("mean_average_parameters"),
        F.avg("average_variables").alias("mean_average_variables"),
    )
