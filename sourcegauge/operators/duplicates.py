"""Copies across repositories: shared code lines, byte-identical files,
near-duplicate files and families of forks.

Similar-set searches use prefix filtering, an exact set-similarity join: each
set's elements are ordered from rarest to most common and two sets with Jaccard
index at least ``t`` must share one of the first ``n - ceil(t * n) + 1``
elements of each. Only pairs sharing such a prefix element are compared, and
every candidate is then verified exactly, so no qualifying pair is missed and
no pair below the threshold is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcegauge.operators import lines as L
from sourcegauge.operators.common import pairs_within_groups
from sourcegauge.session import cut_lineage, materialise


def cross_repo_duplicate_lines(features: DataFrame) -> DataFrame:
    """Code line texts present in at least two repositories."""
    code = features.where(F.col("line_class") == "code")
    per_repo = code.groupBy("line", "repository_url").agg(F.count(F.lit(1)).alias("n"))
    per_line = per_repo.groupBy("line").agg(
        F.count(F.lit(1)).alias("n_repos"), F.sum("n").cast("long").alias("n_occurrences")
    )
    return per_line.where(F.col("n_repos") >= 2)


def content_hashes(python_files: DataFrame) -> DataFrame:
    """``repository_url, path, h, size_bytes`` of non-empty Python files (``h`` is SHA-256)."""
    return python_files.where(F.length("content") > 0).select(
        "repository_url", "path", F.sha2("content", 256).alias("h"), F.length("content").cast("long").alias("size_bytes")
    )


def duplicate_files(python_files: DataFrame) -> DataFrame:
    """Python file contents that occur byte for byte in two or more repositories."""
    hashed = content_hashes(python_files)
    per_repo = hashed.groupBy("h", "repository_url").agg(
        F.count(F.lit(1)).alias("n"), F.max("size_bytes").alias("size_bytes")
    )
    per_content = per_repo.groupBy("h").agg(
        F.max("size_bytes").alias("size_bytes"),
        F.count(F.lit(1)).alias("n_repos"),
        F.sum("n").cast("long").alias("n_files"),
        F.array_sort(F.collect_list("repository_url")).alias("repos"),
    )
    return per_content.where(F.col("n_repos") >= 2).select(
        F.col("h").alias("content_sha256"), "size_bytes", "n_repos", "n_files", "repos"
    )


def _ceil_fraction(n, num: int, den: int):
    """ceil(n * num / den) in integer arithmetic."""
    return ((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long")


def similar_set_pairs(sets: DataFrame, num: int, den: int, min_size: int = 1) -> DataFrame:
    """Pairs ``(a, b)`` with ``a < b`` of set ids whose Jaccard index is at least
    ``num/den``, among sets of at least ``min_size`` elements.

    ``sets`` holds one row per distinct ``(id, elem)``; it is read several
    times, so it is materialised first. Returns ``a, b, inter, n_a, n_b,
    similarity``.
    """
    sets = materialise(sets, "similarity-sets")
    sizes = sets.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_size)
    freq = sets.groupBy("elem").agg(F.count(F.lit(1)).alias("df"))
    ranked = sets.join(freq, "elem").join(sizes, "id")
    prefix_len = F.col("n") - _ceil_fraction(F.col("n"), num, den) + F.lit(1)
    order = Window.partitionBy("id").orderBy("df", "elem")
    prefix = ranked.withColumn("r", F.row_number().over(order)).where(F.col("r") <= prefix_len).select("id", "elem", "n")

    # Sets sharing a prefix element; a very common element's pairs are spread
    # over a grid of join cells. Sizes must allow the threshold:
    # den * min >= num * max.
    shared_prefix = pairs_within_groups(prefix, "elem", "id", ["n"]).select(
        F.col("id_a").alias("a"), F.col("id_b").alias("b"), "n_a", "n_b"
    )
    size_ok = (F.least("n_a", "n_b") * F.lit(den)) >= (F.greatest("n_a", "n_b") * F.lit(num))
    candidates = materialise(shared_prefix.where(size_ok).distinct(), "similarity-candidates")

    ea = sets.select(F.col("id").alias("a"), "elem")
    eb = sets.select(F.col("id").alias("b"), "elem")
    shared = candidates.select("a", "b").join(ea, "a").join(eb, ["b", "elem"])
    inter = shared.groupBy("a", "b").agg(F.count(F.lit(1)).alias("inter"))
    scored = candidates.join(inter, ["a", "b"]).withColumn(
        "similarity", F.col("inter") / (F.col("n_a") + F.col("n_b") - F.col("inter"))
    )
    union = F.col("n_a") + F.col("n_b") - F.col("inter")
    return scored.where(F.col("inter") * F.lit(den) >= union * F.lit(num))


def code_lines_by_content(python_files: DataFrame) -> DataFrame:
    """``file, h, repository_url, path, line``: the code lines of every non-empty
    Python file with its number ``file`` and the SHA-256 ``h`` of its content.

    Both are taken once per file before the split and carried on each line.
    The numbers differ from run to run, so the result must be stored before use.
    """
    hashed = python_files.where(F.length("content") > 0).withColumn("h", F.sha2("content", 256))
    numbered = hashed.withColumn("file", F.monotonically_increasing_id())
    lines = L.docstring_state(L.split_source_lines(numbered, carry=("file", "h")))
    is_code = F.col("line_no").isNotNull() & (L.line_class_expr() == F.lit("code"))
    return lines.where(is_code).select("file", "h", "repository_url", "path", "line")


def near_duplicate_files(python_files: DataFrame, min_lines: int = 10, num: int = 9, den: int = 10) -> DataFrame:
    """Pairs of differing Python files in different repositories whose distinct
    code line sets have Jaccard index at least ``num/den`` (0.9 by default).

    One file stands for all of its content, so byte-identical files are compared
    once and never paired with each other; pairs are expanded back to files last.
    Its number, not the far longer hash, goes with each line through the
    similarity join. The code lines are split, classified and written once; the
    sets and the files of each content are both read from that table.
    """
    code = materialise(code_lines_by_content(python_files), "near-duplicate-code-lines")
    files = materialise(code.select("file", "h", "repository_url", "path").distinct(), "near-duplicate-files")
    contents = files.groupBy("h").agg(F.min("file").alias("id"))
    sets = code.join(contents, F.col("file") == F.col("id"), "left_semi").select(F.col("file").alias("id"), F.col("line").alias("elem")).distinct()
    pairs = similar_set_pairs(sets, num, den, min_size=min_lines).select("a", "b", "similarity")

    files = files.join(contents, "h")
    fa = files.select(F.col("id").alias("a"), F.col("repository_url").alias("ra"), F.col("path").alias("pa"))
    fb = files.select(F.col("id").alias("b"), F.col("repository_url").alias("rb"), F.col("path").alias("pb"))
    matched = pairs.join(fa, "a").join(fb, "b").where(F.col("ra") != F.col("rb"))
    a_first = (F.col("ra") < F.col("rb")) | ((F.col("ra") == F.col("rb")) & (F.col("pa") < F.col("pb")))
    return matched.select(
        F.when(a_first, F.col("ra")).otherwise(F.col("rb")).alias("repo_a"),
        F.when(a_first, F.col("pa")).otherwise(F.col("pb")).alias("path_a"),
        F.when(a_first, F.col("rb")).otherwise(F.col("ra")).alias("repo_b"),
        F.when(a_first, F.col("pb")).otherwise(F.col("pa")).alias("path_b"),
        "similarity",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node id reachable from each node.

    Min-label propagation over an undirected edge list (``src, dst``). A round
    gives every node the smallest label among its own, its neighbours' and that
    of the node its label names (pointer jumping, which doubles the distance
    labels travel). Rounds go on until none changes a label, so chains may have
    any length; each writes its labels to the checkpoint folder, which keeps
    the plan short and lets a lost executor's share be read again. Labels are merged,
    never broadcast, so what the driver holds does not grow with the graph.
    """
    edges = edges.select("src", "dst")
    both = cut_lineage(edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = cut_lineage(
        both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("dst")).select(
            "node", F.least("node", "dst").alias("label"), F.lit(True).alias("changed")
        )
    )
    while labels.where("changed").limit(1).count():
        known = labels.select("node", "label")
        near = both.join(known.withColumnRenamed("node", "src").hint("merge"), "src").select(F.col("dst").alias("node"), "label")
        named = known.select(F.col("node").alias("via"), F.col("label").alias("onward"))
        own = known.join(named.hint("merge"), F.col("label") == F.col("via")).select(
            "node", F.col("onward").alias("label"), F.col("label").alias("old")
        )
        labels = cut_lineage(
            own.unionByName(near.withColumn("old", F.lit(None).cast(near.schema["label"].dataType)))
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.max("old").alias("old"))
            .select("node", "label", (F.col("label") != F.col("old")).alias("changed"))
        )
    return labels.select("node", "label")


def set_signatures(repo_sets: DataFrame) -> DataFrame:
    """``repository_url, sig``: equal ``sig`` exactly when two repositories hold
    the same set of contents (``repo_sets`` is distinct ``repository_url, h``).

    The candidate signature is the set size and four sums of 60-bit pieces of
    the member hashes, a per-repository aggregate with partial aggregation, so
    no repository's hashes are gathered into one row. It is then verified: a
    signature shared by repositories whose sets differ would show a union
    larger than the set size, and such repositories keep one signature each.
    """
    pieces = [F.conv(F.substring("h", 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)") for i in range(4)]
    sums = repo_sets.groupBy("repository_url").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(p).alias(f"s{i}") for i, p in enumerate(pieces)]
    )
    candidate = sums.select(
        "repository_url", "n", F.concat_ws(":", "n", "s0", "s1", "s2", "s3").alias("sig")
    )
    union = (
        repo_sets.join(candidate, "repository_url")
        .select("sig", "h")
        .distinct()
        .groupBy("sig")
        .agg(F.count(F.lit(1)).alias("n_union"))
    )
    checked = candidate.join(union, "sig")
    return checked.select(
        "repository_url",
        F.when(F.col("n_union") == F.col("n"), F.col("sig"))
        .otherwise(F.concat(F.lit("repo:"), F.col("repository_url")))
        .alias("sig"),
    )


def fork_families(python_files: DataFrame, num: int = 1, den: int = 2) -> DataFrame:
    """Repositories linked, directly or through others, by Jaccard index at least
    ``num/den`` (0.5 by default) of their sets of distinct Python file contents.

    Repositories with identical sets are collapsed to one signature first; the
    similarity join runs over distinct signatures, and components are found
    over the linked signatures only. Each repository takes its signature's
    component label, or the signature itself when it is linked to no other.
    """
    # Read twice (signatures and set rows); written once so contents are hashed once.
    repo_sets = materialise(content_hashes(python_files).select("repository_url", "h").distinct(), "fork-repo-sets")
    signature = set_signatures(repo_sets)
    sig_sets = repo_sets.join(signature, "repository_url").select(F.col("sig").alias("id"), F.col("h").alias("elem")).distinct()
    links = similar_set_pairs(sig_sets, num, den).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    sig_labels = connected_components(links).select(F.col("node").alias("sig"), "label")
    repos = signature.join(sig_labels, "sig", "left").select(
        "repository_url", F.coalesce(F.col("label"), F.col("sig")).alias("label")
    )
    family = repos.groupBy("label").agg(
        F.min("repository_url").alias("family_id"), F.count(F.lit(1)).alias("family_size")
    )
    return (
        repos.join(family, "label")
        .where(F.col("family_size") >= 2)
        .select("repository_url", "family_id", "family_size")
    )


def block_duplication(features: DataFrame, repos: DataFrame, block_lines: int = 4) -> DataFrame:
    """Per repository the share of its code that lies in copied blocks.

    A block is ``block_lines`` consecutive code lines of one file, other lines passed over.
    It is a repeat if an equal one starts earlier in the repository, by path, then line.
    A line in several repeats counts once.

    Blocks are made in the files' own partitions and grouped by a hash of their text, which
    spreads a large repository over all tasks. Only blocks that occur twice come back to be
    compared with the first of their kind.
    """
    in_file = Window.partitionBy(*L.FILE_KEYS).orderBy("line_no")
    code = features.where(F.col("line_class") == "code").select(*L.FILE_KEYS, "line_no", "line")
    # No line holds a line feed, so equal joined texts are equal blocks.
    texts = F.concat_ws("\n", "line", *(F.lead("line", i).over(in_file) for i in range(1, block_lines)))
    whole = F.lead("line", block_lines - 1).over(in_file).isNotNull()
    blocks = code.select(*L.FILE_KEYS, "line_no", F.row_number().over(in_file).alias("at"), F.when(whole, F.md5(texts)).alias("block"))
    blocks = materialise(blocks, "code-blocks")
    place = F.struct("path", "line_no")
    copied = blocks.where("block is not null").groupBy("repository_url", "block").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    repeats = blocks.join(copied.where("n > 1"), ["repository_url", "block"]).where(place != F.col("first"))
    # What each repeat adds to the lines that the one before it covers.
    before = F.lag("at").over(Window.partitionBy(*L.FILE_KEYS).orderBy("at"))
    added = repeats.select("repository_url", F.least(F.lit(block_lines), F.coalesce(F.col("at") - before, F.lit(block_lines))).alias("added"))
    sums = added.groupBy("repository_url").agg(F.sum("added").alias("n_repeated"))
    sizes = blocks.groupBy("repository_url").agg(F.count("*").alias("n_code_lines"))
    counted = repos.select("repository_url").join(sizes, "repository_url", "left").join(sums, "repository_url", "left")
    counted = counted.fillna(0, ["n_code_lines", "n_repeated"])
    share = F.when(F.col("n_code_lines") > 0, F.col("n_repeated") * 100.0 / F.col("n_code_lines"))
    return counted.select("repository_url", "n_code_lines", "n_repeated", share.alias("block_duplication"))


SPREADS = {
    "lines": "numberOfLines", "nesting": "nestingFactor", "duplication": "codeDuplication",
    "params": "averageParameters", "variables": "averageVariables",
}


def fork_family_report(families: DataFrame, python_files: DataFrame, report: DataFrame) -> DataFrame:
    """Per fork family the file contents that several members share, its largest member and the spread of each figure."""
    members = families.select("repository_url", "family_id", "family_size")
    held = content_hashes(python_files).select("repository_url", "h").distinct().join(members, "repository_url")
    shared = held.groupBy("family_id", "h").agg(F.count("*").alias("n")).where("n > 1")
    shared = shared.groupBy("family_id").agg(F.array_sort(F.collect_list("h")).alias("shared_files"))
    ends = [end(column).alias(f"{name}_{end.__name__}") for name, column in SPREADS.items() for end in (F.min, F.max)]
    largest = F.min(F.struct((-F.col("numberOfLines")).alias("size"), "repository_url")).alias("largest")
    figures = report.join(members, "repository_url").groupBy("family_id", "family_size").agg(largest, *ends)
    return figures.join(shared, "family_id", "left").select(
        "family_id", "family_size", F.coalesce("shared_files", F.array().cast("array<string>")).alias("shared_files"),
        F.col("largest.repository_url").alias("largest_url"), *(f"{name}_{end}" for name in SPREADS for end in ("min", "max")),
    )
