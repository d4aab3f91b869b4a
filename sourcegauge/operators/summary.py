"""Corpus-level summaries, rankings and approximate figures over the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcegauge.operators.common import top_k

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
QUANTILE_METRICS = ("numberOfLines", "nestingFactor", "codeDuplication", "averageParameters", "averageVariables")

# Relative standard deviation of the HyperLogLog++ sketches: 1%, so a 5% error
# is five standard deviations away.
APPROX_RSD = 0.01


def corpus_summary(measures: DataFrame, features: DataFrame) -> DataFrame:
    """One row: repositories, failures, Python files, lines, lines of code, distinct
    tokens and the mean of each metric.

    Per-repository rows and distinct tokens are tagged and unioned so one global
    aggregate (with partial aggregation) produces the whole row.
    """
    repos = measures.select(
        F.lit("repo").alias("kind"),
        F.col("fetch_error"),
        F.col("python_files"),
        F.col("physical_lines"),
        F.col("number_of_lines"),
        F.col("nesting_factor"),
        F.col("code_duplication"),
        F.col("average_parameters"),
        F.col("average_variables"),
    )
    tokens = (
        features.where(F.col("token").isNotNull())
        .select("token")
        .distinct()
        .select(
            F.lit("token").alias("kind"),
            F.lit(None).cast("string").alias("fetch_error"),
            *[F.lit(None).cast(t).alias(c) for c, t in [
                ("python_files", "long"), ("physical_lines", "long"), ("number_of_lines", "long"),
                ("nesting_factor", "double"), ("code_duplication", "double"),
                ("average_parameters", "double"), ("average_variables", "double"),
            ]],
        )
    )
    is_repo = F.col("kind") == "repo"
    return repos.unionByName(tokens).agg(
        F.count_if(is_repo).alias("n_repos"),
        F.count_if(is_repo & F.col("fetch_error").isNotNull()).alias("n_failed"),
        F.coalesce(F.sum("python_files"), F.lit(0)).cast("long").alias("n_python_files"),
        F.coalesce(F.sum("physical_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.sum("number_of_lines"), F.lit(0)).cast("long").alias("total_lines_of_code"),
        F.count_if(F.col("kind") == "token").alias("n_tokens"),
        F.avg("nesting_factor").alias("mean_nesting_factor"),
        F.avg("code_duplication").alias("mean_code_duplication"),
        F.avg("average_parameters").alias("mean_average_parameters"),
        F.avg("average_variables").alias("mean_average_variables"),
    )


def top_repos_by_lines(report: DataFrame, k: int = 100) -> DataFrame:
    ranked = top_k(report, k, [F.col("numberOfLines").desc(), F.col("repository_url").asc()])
    return ranked.select(
        "rank", "repository_url", "numberOfLines", "nestingFactor", "codeDuplication", "averageParameters", "averageVariables"
    )


def parameter_histogram(features: DataFrame) -> DataFrame:
    """Signatures and repositories per non-null parameter count."""
    samples = features.where(F.col("param_count").isNotNull())
    per_repo = samples.groupBy("param_count", "repository_url").agg(F.count(F.lit(1)).alias("n"))
    return per_repo.groupBy("param_count").agg(
        F.sum("n").cast("long").alias("n_signatures"), F.count(F.lit(1)).alias("n_repos")
    )


def metric_quantiles(report: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of each report metric (Greenwald-Khanna sketches;
    rank error at most ``n / accuracy``); the value is always one of the data."""
    stacked = report.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in QUANTILE_METRICS])
        ).alias("m")
    ).select("m.metric", "m.value")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_metric = stacked.groupBy("metric").agg(
        F.percentile_approx("value", qs, accuracy).alias("values"), F.count("value").alias("n")
    )
    return per_metric.select(
        "metric",
        F.posexplode(qs).alias("i", "q"),
        "values",
        "n",
    ).select("metric", "q", F.when(F.col("n") > 0, F.col("values")[F.col("i")]).alias("value"), "n")


def approx_library_counts(features: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated repositories per token from mergeable sketches, with no exact
    (repository, token) deduplication shuffle."""
    tokens = features.where(F.col("token").isNotNull())
    return tokens.groupBy("token").agg(F.approx_count_distinct("repository_url", rsd).alias("approx_n_repos"))


def approx_distinct_code_lines(features: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    code = features.where(F.col("line_class") == "code")
    return code.agg(
        F.count(F.lit(1)).alias("n_code_lines"), F.approx_count_distinct("line", rsd).alias("approx_distinct")
    )


def approx_code_duplication(features: DataFrame, repos: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per repository: exact code line count and duplication from an estimated
    distinct count (capped at the line count)."""
    code = features.where(F.col("line_class") == "code")
    per_repo = code.groupBy("repository_url").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("line", rsd).alias("e")
    )
    joined = repos.select("repository_url").join(per_repo, "repository_url", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    e = F.least(F.col("e"), n)
    return joined.select(
        "repository_url",
        n.alias("n_code_lines"),
        F.when(n > 0, (n - e).cast("double") * F.lit(100.0) / n.cast("double")).alias("approx_code_duplication"),
    )
