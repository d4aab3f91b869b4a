"""The external packages that repositories depend on, by their import statements.

The libraries figure of the record keeps import tokens as written, with standard and
local modules among them. Here statements are read in full, names are cut to their
top-level package, and packages that the standard library or the repository itself
provides are left out. An audit sets them against what requirements files declare.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcegauge.functions.text import LOW_SET
from sourcegauge.operators.lines import FILE_KEYS, split_source_lines
from sourcegauge.session import materialise

GAP = r"[ \t\f]"
NAME = r"[\p{L}\p{Nl}_][\w\p{M}]*+"
MODULE = rf"{NAME}(?:\.{NAME})*+"
ONE = rf"{MODULE}(?:{GAP}+as{GAP}+{NAME})?+"
# A statement starts a line or follows a semicolon or colon, and fits as a whole.
STATEMENT = (
    rf"(?U)(?:^|(?<=[;:])){GAP}*+(?:import{GAP}++{ONE}(?:{GAP}*+,{GAP}*+{ONE})*+(?={GAP}*+(?:;|\z))"
    rf"|from{GAP}++{MODULE}{GAP}++import(?!\w))"
)
PACKAGE = rf"(?U)(?:^{GAP}*+(?:import|from){GAP}++|,{GAP}*+)({NAME})"


def statement_lines(features: DataFrame) -> DataFrame:
    """``repository_url, text`` of code lines that may import something, without comments;
    lines that end in a backslash are joined with the next.

    These few lines are stored, so that files are split into lines once."""
    in_file = Window.partitionBy(*FILE_KEYS).orderBy("line_no")
    bare = F.regexp_replace("line", r"(?s)#.*", "")
    code = features.where("line_class = 'code'").select(*FILE_KEYS, "line_no", bare.alias("text"))
    code = code.withColumn("goes_on", F.col("text").endswith("\\"))
    joined = (F.lag("line_no").over(in_file) == F.col("line_no") - 1) & F.lag("goes_on").over(in_file)
    code = code.withColumn("joined", F.coalesce(joined, F.lit(False)))
    code = materialise(code.where("goes_on or joined or text like '%import%'"), "statement-lines")
    alone = code.where("not goes_on and not joined").select("repository_url", "text")
    parts = code.where("goes_on or joined")
    parts = parts.withColumn("start", F.max(F.when(~F.col("joined"), F.col("line_no"))).over(in_file))
    pieces = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    whole = F.array_join(F.transform(pieces, lambda p: F.regexp_replace(p["text"], r"\\\z", " ")), "")
    return alone.unionByName(parts.groupBy(*FILE_KEYS, "start").agg(whole.alias("text")).select("repository_url", "text"))


def packages_in(text: str) -> Column:
    """Top-level packages of all import statements in a line, repeats included."""
    statements = F.regexp_extract_all(text, F.lit(STATEMENT), F.lit(0))
    return F.flatten(F.transform(statements, lambda s: F.regexp_extract_all(s, F.lit(PACKAGE), F.lit(1))))


def imported_packages(features: DataFrame) -> DataFrame:
    """``repository_url, package``: each top-level package that a repository imports, once."""
    found = statement_lines(features).select("repository_url", F.explode(packages_in("text")).alias("package"))
    return found.distinct()


def own_names(python_files: DataFrame, suffix: str = ".py") -> DataFrame:
    """``repository_url, package``: names that a repository provides itself, by its Python files and their folders."""
    stem = F.expr(f"left(path, length(path) - {len(suffix)})")
    return python_files.select("repository_url", F.explode(F.split(stem, "/")).alias("package")).distinct()


def external_packages(
    features: DataFrame, python_files: DataFrame, standard: Iterable[str] = sys.stdlib_module_names
) -> DataFrame:
    """``repository_url, package``: each package that a repository imports from elsewhere, once.

    ``standard`` names the modules of the standard library, by default those of the Python
    that runs this.
    """
    foreign = imported_packages(features).where(~F.col("package").isin(*standard))
    return foreign.join(own_names(python_files), ["repository_url", "package"], "left_anti")


def external_libraries(
    features: DataFrame, python_files: DataFrame, repos: DataFrame, standard: Iterable[str] = sys.stdlib_module_names
) -> DataFrame:
    """``repository_url, external_libraries``: the sorted external packages of every repository of ``repos``."""
    lists = external_packages(features, python_files, standard).groupBy("repository_url").agg(F.array_sort(F.collect_list("package")).alias("found"))
    joined = repos.select("repository_url").join(lists, "repository_url", "left")
    return joined.select("repository_url", F.coalesce("found", F.array().cast("array<string>")).alias("external_libraries"))


# A name, then the end of the line or what may follow a name: extras, a version, a marker or an address.
DECLARED = r"^([A-Za-z0-9](?:[A-Za-z0-9._-]*[A-Za-z0-9])?+)[\x00-\x20]*+(?:\z|[\[(<>;@]|[=!~]=)"


def common_name(package: str) -> Column:
    """A package name in the form in which imports and requirements are compared: ``Foo.-bar`` is ``foo_bar``."""
    return F.lower(F.regexp_replace(package, r"[._-]+", "_"))


def declared_packages(snapshot: DataFrame, file_name: str = "requirements.txt") -> DataFrame:
    """``repository_url, package`` for every line of a requirements file, in any folder, that names a package.

    Options, addresses without a name and other lines declare nothing.
    """
    files = snapshot.where(F.substring_index("path", "/", -1) == file_name)
    line = F.btrim(F.regexp_replace("line", r"(?s)#.*", ""), F.lit(LOW_SET))
    named = split_source_lines(files).select("repository_url", F.regexp_extract(line, DECLARED, 1).alias("package"))
    return named.where("package != ''")


def dependency_audit(features: DataFrame, python_files: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``repository_url, package, imported, declared``: external packages that a repository imports or declares.

    Imported but not declared packages are missing from its requirements; declared but
    not imported ones may be unused, or be installed under another name than they are imported by.
    """
    imported = external_packages(features, python_files).withColumn("imported", F.lit(True))
    declared = declared_packages(snapshot).withColumn("imported", F.lit(False))
    uses = imported.unionByName(declared).withColumn("package", common_name("package"))
    return uses.groupBy("repository_url", "package").agg(
        F.bool_or("imported").alias("imported"), F.bool_or(~F.col("imported")).alias("declared")
    )
