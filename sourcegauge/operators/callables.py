"""Every Python function with its size: parameters, lines and depth of loops.

The record's averages read only ``def`` lines in column 0, with their parameters on
that line. Here methods, inner functions and headers over several lines count too.

What a function spans follows from the indents of the lines after it, so a file's code
lines are read in order, in one pass, by the task that holds the file.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcegauge.functions import text
from sourcegauge.functions.shipping import ship_by_value
from sourcegauge.operators.lines import FILE_KEYS

ship_by_value(__name__)

GAP = r"[ \t\f]"
FUNCTION = re.compile(rf"(?:async{GAP}+)?def{GAP}+([^\W\d]\w*){GAP}*\(")
LOOP = re.compile(rf"(?:async{GAP}+)?for{GAP}")
# What matters in a header. Strings may hold anything; only those of three quotes go over line ends.
TOKEN = re.compile(
    r"""(?P<skip>\#[^\n]*|\\\n|\s+)"""
    r"""|(?P<string>\"{3}(?:[^"\\]|\\.|"(?!""))*+(?:\"{3}|\Z)|'{3}(?:[^'\\]|\\.|'(?!''))*+(?:'{3}|\Z)"""
    r"""|"(?:[^"\\\n]|\\.)*+"?|'(?:[^'\\\n]|\\.)*+'?)"""
    r"""|(?P<open>[(\[{])|(?P<close>[)\]}])|(?P<comma>,)|(?P<word>[^\s#\\"'()\[\]{},]+|\\)""",
    re.DOTALL,
)
SCHEMA = "line_no int, name string, n_params int, n_lines int, loop_depth int"


def read_headers(source: str, opened: list[int]) -> dict[int, tuple[int, int]]:
    """Where the bracket at each offset of ``opened`` closes, and the parameters in it.

    Brackets that never close are left out. A scan from one bracket settles the later
    ones that it meets, so unclosed brackets do not make it start over each time.
    """
    wanted, met, found = set(opened), set(), {}
    for start in opened:
        if start in met:
            continue
        inside: list[list] = []  # per open bracket: its offset, parameters so far, the current one's text
        for token in TOKEN.finditer(source, start):
            kind = token.lastgroup
            if kind == "skip":
                continue
            if kind == "open":
                if inside:
                    inside[-1][2] += "("
                inside.append([token.start(), 0, ""])
                met.add(token.start())
            elif kind == "close":
                offset, n, last = inside.pop()
                if offset in wanted:
                    found[offset] = (token.start(), n + (last not in ("", "*", "/")))
                if not inside:
                    break
            elif kind == "comma":
                inside[-1][1] += inside[-1][2] not in ("", "*", "/")
                inside[-1][2] = ""
            elif len(inside[-1][2]) < 2:
                inside[-1][2] += token[0][:2]
    return found


def functions_of(lines: Iterable[dict]) -> list[dict]:
    """The functions of one file from its code lines (``line_no, indent, line``) in order."""
    lines = list(lines)
    bare = [line["line"][line["indent"] :] for line in lines]
    starts, length = [], 0
    for own in bare:
        starts.append(length)
        length += len(own) + 1
    heads = {i: m for i, own in enumerate(bare) if (m := FUNCTION.match(own)) and m[1].isidentifier()}
    headers = read_headers("\n".join(bare), [starts[i] + m.end() - 1 for i, m in heads.items()])
    done, functions, loops = [], [], []  # functions and loops (their lines) whose bodies are open

    def close(indent: int, at: int) -> None:
        # A body starts after the header; lines within the header cannot end it.
        for f in [f for f in functions if f["indent"] >= indent and f["header_end"] < at]:
            f["n_lines"] = at - f["header_end"] - 1
            functions.remove(f)
        while loops and lines[loops[-1]]["indent"] >= indent:
            loops.pop()

    for i, line in enumerate(lines):
        close(line["indent"], i)
        if i in heads and (header := headers.get(starts[i] + heads[i].end() - 1)):
            end = bisect_right(starts, header[0]) - 1
            functions.append({"line_no": line["line_no"], "name": heads[i][1], "n_params": header[1], "loop_depth": 0, "indent": line["indent"], "header_end": end})
            done.append(functions[-1])
        if LOOP.match(bare[i]):
            loops.append(i)
            for f in functions:
                f["loop_depth"] = max(f["loop_depth"], len(loops) - bisect_right(loops, f["header_end"]))
    close(-1, len(lines))
    return done


def function_report(features: DataFrame) -> DataFrame:
    """``repository_url, path, line_no, name, n_params, n_lines, loop_depth`` of every function.

    ``n_params`` counts ``self`` but no lone ``*`` or ``/``; ``n_lines`` the code lines of the
    body, which ends before the next line indented no further than the function;
    ``loop_depth`` the most loops of the body that lie within one another. Functions whose
    header never closes are left out.
    """
    code = features.where("line_class = 'code'").select(*FILE_KEYS, F.struct("line_no", text.indent("line").alias("indent"), "line").alias("l"))
    # The line table is partitioned by file already, so this gathers without a shuffle.
    files = code.groupBy(*FILE_KEYS).agg(F.sort_array(F.collect_list("l")).alias("lines"), F.bool_or(F.col("l.line").contains("def")).alias("any"))
    files = files.where("any").drop("any")

    def run(batches):
        for batch in batches:
            for url, path, lines in zip(*batch.columns, strict=True):
                found = functions_of(lines.as_py())
                columns = [[f[name] for f in found] for name in ("line_no", "name", "n_params", "n_lines", "loop_depth")]
                kinds = [pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
                keys = [pa.array([key.as_py()] * len(found), pa.string()) for key in (url, path)]
                arrays = keys + [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, [*FILE_KEYS, "line_no", "name", "n_params", "n_lines", "loop_depth"])

    return files.mapInArrow(run, f"repository_url string, path string, {SCHEMA}")
