"""Per-file and per-repository metrics over the line table.

Every repository of the snapshot gets a row, also when its fetch failed or it
has no Python file. Per-file figures aggregate by file, which needs no shuffle
because the line table is already partitioned by file. Per-repository figures
first group lines by (repository, class, text), which is keyed by the text so a
huge repository spreads over every partition and repeated lines collapse before
they move, then by import token, and last by repository.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcegauge.functions import text
from sourcegauge.operators.lines import FILE_KEYS


def _zero():
    return F.lit(0).cast("long")


def file_metrics(features: DataFrame) -> DataFrame:
    """Measurements of each Python file, to find which files drive a repository's figures."""
    is_code = F.col("line_class") == "code"
    per_file = features.groupBy(*FILE_KEYS).agg(
        F.count("line_no").alias("physical_lines"),
        F.count_if(is_code).alias("code_lines"),
        F.count_if(F.col("counted")).alias("nesting"),
        F.count("param_count").alias("param_samples"),
        F.avg("param_count").alias("params_mean"),
        F.avg("n_assign").alias("assignments_mean"),
        F.count_if(F.col("malformed")).alias("malformed_imports"),
        F.count_distinct(F.when(is_code, F.col("line"))).alias("distinct_code_lines"),
    )
    return per_file.select(
        *FILE_KEYS,
        "physical_lines",
        "code_lines",
        "nesting",
        "param_samples",
        F.col("params_mean").cast("double"),
        F.col("assignments_mean").cast("double"),
        "malformed_imports",
        "distinct_code_lines",
    )


def file_nesting(features: DataFrame) -> DataFrame:
    return features.groupBy(*FILE_KEYS).agg(F.count_if(F.col("counted")).alias("nesting"))


def repo_libraries(features: DataFrame, repos: DataFrame) -> DataFrame:
    """Distinct import tokens of each repository in first-seen order (path, then line).

    The first occurrence of each (repository, token) is found by a grouped min,
    so only one row per distinct token reaches the per-repository list.
    """
    firsts = (
        features.where(F.col("token").isNotNull())
        .groupBy("repository_url", "token")
        .agg(F.min(F.struct("path", "line_no")).alias("first"))
    )
    libs = firsts.groupBy("repository_url").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("first").alias("first"), F.col("token").alias("token")))),
            lambda x: x["token"],
        ).alias("libraries")
    )
    return repos.select("repository_url").join(libs, "repository_url", "left").select(
        "repository_url", F.coalesce("libraries", F.array().cast("array<string>")).alias("libraries")
    )


def render_libraries(libraries) -> F.Column:
    """``[a,b]`` rendering of a token array, as the legacy record writes it."""
    return F.concat(F.lit("["), F.array_join(libraries, ","), F.lit("]"))


def duplication_pct(n, d) -> F.Column:
    """``(n - d) * 100 / n``; null when there is no code line."""
    return F.when(n > 0, (n - d).cast("double") * F.lit(100.0) / n.cast("double"))


def repo_text_groups(features: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lines grouped by ``(repository_url, line_class, line)``, and also by path
    for lines that carry an import token.

    Every per-line feature except the nesting mark is a function of the class
    and text, so it is recomputed once per group afterwards instead of being
    aggregated; the aggregates are all numeric, which keeps this a hash
    aggregate. Import-token groups keep their path and first line number, the
    occurrence order of the libraries figure. The shuffle is keyed by the text,
    so a huge repository spreads over all partitions.

    With ``tasks``, that many tasks hold the groups, each a share that stays the same
    in a larger corpus; ``features`` must be partitioned by file. Lines repeated in a
    file are then counted there before they move. Without it, Spark's number of shuffle
    partitions holds.
    """
    token_path = F.when(F.col("token").isNotNull(), F.col("path")).alias("token_path")
    counts = [
        F.count("line_no").alias("n"),
        F.count_if(F.col("counted")).alias("counted"),
        F.count_if(F.col("line_no").isNull() | (F.col("line_no") == 1)).alias("files"),
        F.min("line_no").alias("first_no"),
    ]
    if tasks is None:
        groups = features.groupBy("repository_url", "line_class", "line", token_path).agg(*counts)
    else:
        in_files = features.groupBy(*FILE_KEYS, "line_class", "line", token_path).agg(*counts).drop("path")
        spread = in_files.repartition(tasks, "repository_url", "line_class", "line")
        groups = spread.groupBy("repository_url", "line_class", "line", "token_path").agg(
            *(F.sum(name).alias(name) for name in ("n", "counted", "files")), F.min("first_no").alias("first_no")
        )
    is_code = F.col("line_class") == "code"
    is_import = is_code & text.starts_import(text.trimmed("line"))
    return groups.select(
        "*",
        F.when(is_import, text.import_token("line")).alias("token"),
        F.when(text.is_def_line("line"), text.param_count("line")).alias("param_count"),
        text.assignment_count("line").alias("n_assign"),
        (is_import & text.import_malformed("line")).alias("malformed"),
    )


def repo_measures(features: DataFrame, repos: DataFrame, tasks: int | None = None) -> DataFrame:
    """All per-repository figures, one row per repository of ``repos``.

    ``repos`` has ``repository_url`` and ``fetch_error``. Three aggregations, each
    combined before its shuffle: per (repository, class, text), per (repository,
    import token), then per repository. So only one row per distinct token reaches
    a repository's list, however many lines import it. The nesting factor is
    the mean of per-file loop counts, i.e. all counted loops over the number
    of Python files. Libraries are the distinct tokens ordered by first
    occurrence (path, then line number). ``tasks`` is that of ``repo_text_groups``.
    """
    groups = repo_text_groups(features, tasks)
    n = F.col("n")
    is_code = F.col("line_class") == "code"
    has_token = F.col("token_path").isNotNull()

    def lines_of(line_class):
        return F.sum(F.when(F.col("line_class") == line_class, n)).alias(line_class)

    sums = [
        F.sum("files").alias("python_files"),
        F.sum(n).alias("physical_lines"),
        F.sum("counted").alias("counted"),
        F.sum(F.when(F.col("param_count").isNotNull(), n)).alias("param_samples"),
        F.sum(n * F.col("param_count")).alias("param_sum"),
        F.sum(n * F.col("n_assign")).alias("assign_sum"),
        F.sum(F.when(F.col("malformed"), n)).alias("malformed_imports"),
        *map(lines_of, ("code", "fence", "comment", "docstring", "blank")),
    ]
    names = [
        "python_files", "physical_lines", "counted", "param_samples", "param_sum", "assign_sum",
        "malformed_imports", "code", "fence", "comment", "docstring", "blank",
    ]
    per_token = groups.groupBy("repository_url", F.when(has_token, F.col("token")).alias("token")).agg(
        *sums,
        # A line without a token is one group already; one with a token has a group per path.
        (F.count_if(is_code & ~has_token) + F.count_distinct(F.when(has_token, F.col("line")))).alias("n_distinct"),
        F.min(F.when(has_token, F.struct(F.col("token_path").alias("path"), F.col("first_no")))).alias("first"),
    )
    tokens = F.collect_list(F.when(F.col("token").isNotNull(), F.struct("first", "token")))
    totals = per_token.groupBy("repository_url").agg(
        *(F.sum(name).alias(name) for name in (*names, "n_distinct")),
        F.transform(F.array_sort(tokens), lambda x: x["token"]).alias("libraries"),
    )
    joined = repos.select("repository_url", "fetch_error").join(totals, "repository_url", "left")

    def z(name):
        return F.coalesce(F.col(name), _zero()).cast("long")

    return joined.select(
        "repository_url",
        "fetch_error",
        z("python_files").alias("python_files"),
        z("physical_lines").alias("physical_lines"),
        z("code").alias("number_of_lines"),
        z("fence").alias("fence"),
        z("comment").alias("comment"),
        z("docstring").alias("docstring"),
        z("blank").alias("blank"),
        z("n_distinct").alias("n_distinct"),
        z("param_samples").alias("n_samples"),
        z("malformed_imports").alias("malformed_import_lines"),
        F.coalesce("libraries", F.array().cast("array<string>")).alias("libraries"),
        F.when(z("python_files") > 0, z("counted") / z("python_files")).otherwise(F.lit(0.0)).alias("nesting_factor"),
        duplication_pct(z("code"), z("n_distinct")).alias("code_duplication"),
        F.when(z("param_samples") > 0, z("param_sum") / z("param_samples")).otherwise(F.lit(0.0)).alias(
            "average_parameters"
        ),
        F.when(z("physical_lines") > 0, z("assign_sum") / z("physical_lines")).otherwise(F.lit(0.0)).alias(
            "average_variables"
        ),
    )


def repo_report(measures: DataFrame) -> DataFrame:
    """The per-repository result record."""
    return measures.select(
        "repository_url",
        F.col("number_of_lines").alias("numberOfLines"),
        render_libraries(F.col("libraries")).alias("libraries"),
        F.col("nesting_factor").alias("nestingFactor"),
        F.col("code_duplication").alias("codeDuplication"),
        F.col("average_parameters").alias("averageParameters"),
        F.col("average_variables").alias("averageVariables"),
        "malformed_import_lines",
        "fetch_error",
    )


def line_class_counts(measures: DataFrame) -> DataFrame:
    return measures.select(
        "repository_url",
        "python_files",
        "physical_lines",
        "fence",
        "comment",
        "docstring",
        "blank",
        F.col("number_of_lines").alias("code"),
    )
