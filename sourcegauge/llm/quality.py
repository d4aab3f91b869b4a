"""Text quality rules, applied as a cascade.

Every rule is a SQL expression over text measures. Some measures cost far more
than others, and some rules reject far more texts; a sample tells which. The
cascade runs the rules in the order of rejections per second, and a text that
one rule rejects is not measured for the next. Measures that a frame already has
as columns are read from there.
"""

from __future__ import annotations

import time
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\\x20\\x09-\\x0D]+"
SYMBOL = "[#*$%&|<>]"

N_WORDS = f"regexp_count({{text}}, '{WORD}')"
WORD_CHARS = r"(length({text}) - regexp_count({text}, '[\\x20\\x09-\\x0D]'))"
N_SYMBOLS = f"regexp_count({{text}}, '{SYMBOL}')"
LINES = f"filter(split({{text}}, '\n', -1), line -> line rlike '{WORD}')"
# Lines less distinct lines: every line after the first of its kind.
N_DUP_LINES = f"transform(array({LINES}), own -> size(own) - size(array_distinct(own)))[0]"
# Three-word windows are sorted by hash, so that equal ones become neighbours; the
# windows that have an equal neighbour go back into text order. Each then adds
# the words that the window before it did not already cover.
WINDOWS = (
    "transform(sequence(0, size(words) - 3), i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as h, i as i))"
)
REPEATED = (
    f"if(size(words) < 4, 0, transform(array(sort_array({WINDOWS})), w ->"
    " transform(array(sort_array(transform(filter(w, (x, k) ->"
    " (k > 0 and w[greatest(k - 1, 0)].h = x.h) or (k < size(w) - 1 and w[least(k + 1, size(w) - 1)].h = x.h)), x -> x.i))),"
    " at -> aggregate(transform(at, (p, k) -> if(k = 0, 3, least(3, p - at[greatest(k - 1, 0)]))), 0, (a, b) -> a + b)"
    ")[0])[0])"
)
ALL_WORDS = f"array(regexp_extract_all({{text}}, '{WORD}', 0))"
N_REPEAT_WORDS = f"transform({ALL_WORDS}, words -> {REPEATED})[0]"
MEASURES = {
    "n_words": N_WORDS,
    "word_chars": WORD_CHARS,
    "n_symbols": N_SYMBOLS,
    "n_lines": f"size({LINES})",
    "n_dup_lines": N_DUP_LINES,
    "n_repeat_words": N_REPEAT_WORDS,
}
# Measures that only the cascade takes, of the texts that get so far.
DETAILS = {
    "n_letters": r"regexp_count({text}, '[\\p{L}\\p{M}]')",
    "n_cut_lines": r"regexp_count({text}, '(?m)(?:\\.\\.\\.|\u2026)[\\x20\\t\\r]*+$')",
    "n_bullet_lines": r"regexp_count({text}, '(?m)^[\\x20\\t]*+[-*\u2022\u2023\u25aa\u25cf][\\x20\\t]')",
}


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all ``MEASURES`` of each whole text as columns.

    Words end at ASCII white space; a null text counts as empty. ``n_lines`` counts
    the lines with a word, ``n_dup_lines`` those of them that equal an earlier line,
    and ``n_repeat_words`` the words in three-word windows that occur at least
    twice. Existing columns of these names are replaced.
    """
    names = [c for c in docs.columns if c not in MEASURES]
    sql = {name: sql.replace("{text}", f"coalesce(`{text_col}`, '')") for name, sql in MEASURES.items()}
    # Both measures of the word list come from one reading of it.
    both = f"transform({ALL_WORDS}, words -> struct(size(words) as n_words, {REPEATED} as n_repeat_words))[0]"
    listed = docs.select(
        *names,
        F.expr(both.replace("{text}", f"coalesce(`{text_col}`, '')")).alias("__words"),
        *(F.expr(sql[name]).cast("long").alias(name) for name in ("word_chars", "n_symbols", "n_lines", "n_dup_lines")),
    )
    return listed.select(
        *names,
        *(F.col(f"__words.{m}" if m in ("n_words", "n_repeat_words") else m).cast("long").alias(m) for m in MEASURES),
    )


@dataclass(frozen=True)
class Rule:
    """A text is rejected when ``rejects`` holds: SQL with measures in braces."""

    name: str
    rejects: str


RULES = (
    Rule("too few words", "{n_words} < 5"),
    Rule("symbols among the words", "5 * {n_symbols} > {n_words}"),
    Rule("words too short or long on average", "not {word_chars} between 2 * {n_words} and 15 * {n_words}"),
    Rule("lines repeated", "2 * {n_dup_lines} > {n_lines}"),
    Rule("word sequences repeated", "2 * {n_repeat_words} > {n_words}"),
    Rule("few letters", "2 * {n_letters} < {word_chars}"),
    Rule("lines cut off", "10 * {n_cut_lines} > 3 * {n_lines}"),
    Rule("hardly more than a list", "10 * {n_bullet_lines} > 9 * {n_lines}"),
)


def rejects(rule: Rule, text_col: str = "text", known: Collection[str] = ()) -> Column:
    """Whether ``rule`` rejects a text; measures in ``known`` are columns, the others are taken on the spot."""
    sql = rule.rejects
    for name, measure in (MEASURES | DETAILS).items():
        sql = sql.replace(f"{{{name}}}", name if name in known else measure.replace("{text}", f"coalesce(`{text_col}`, '')"))
    return F.expr(sql)


def order_rules(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    text_col: str = "text",
    known: Collection[str] = (),
    sample_rows: int = 1000,
) -> list[Rule]:
    """``rules`` by rejections per second on ``sample_rows`` texts, the best first.

    A rule costs the time that it adds to reading the sample, the better of two runs. The
    order changes only the cost of a cascade, never what it keeps.
    """
    sample = docs.select(text_col, *known).limit(sample_rows).cache()
    total = sample.count()

    def run(condition: Column) -> tuple[float, int]:
        started = time.perf_counter()
        rejected = sample.where(condition).count()
        return time.perf_counter() - started, rejected

    reading = min(run(F.length(text_col) >= 0) for _ in range(2))[0]
    gains = {}
    for rule in rules:
        seconds, rejected = min(run(rejects(rule, text_col, known)) for _ in range(2))
        gains[rule] = (rejected + 1) / (total + 1) / max(seconds - reading, 1e-3)
    sample.unpersist()
    return sorted(rules, key=gains.get, reverse=True)


def passes(ordered: list[Rule], text_col: str = "text", known: Collection[str] = ()) -> Column:
    """Whether a text passes every rule; rules after the first that rejects it are not evaluated."""
    verdict = F.lit(True)
    for rule in reversed(ordered):
        verdict = F.when(rejects(rule, text_col, known), F.lit(False)).otherwise(verdict)
    return verdict
