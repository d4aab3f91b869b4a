"""Generated repositories: the report equals a straightforward sequential
implementation of the line rules, and ignores row order and partitioning."""

import datetime as dt

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sourcegauge import schemas
from sourcegauge.plans.corpus import Corpus

VOCAB = [
    "import os", "from a.b import c", "    import inner", " import json", "\timport json", "import sys, re",
    "import  os", "import ", "from_x=1", "important = 1", "def f(a, b):", "def g():", "def h(a=(1,2), b):",
    "def k(,):", "default = g(1, 2, 3)", "    def m(self, a):", '"""', '"""one-liner"""', '    """', "# y = 2",
    "    # note", "", "   ", "\x0c", "for i in x:", "  for j in y:", "    for k in z:", "        for e in q:",
    "format(d)", "x = 1", "x=1", "x == 1", "a = 1; b = 2", "é = ü", "return total", " x = 1",
]

ASSIGN = regex.compile(r"(?<!\w)\w+\W=\W+\w+")


def physical_lines(lines, final):
    """The lines the generated text holds: without a final terminator, a last
    empty line only leaves the previous line's terminator at the end of the
    text, and a final terminator adds no line."""
    if not final and lines and lines[-1] == "":
        return lines[:-1]
    return lines


def reference_report(files, final):
    """Per repository: the six figures and malformed count, computed line by line."""
    out = {}
    for repo in sorted({r for r, _ in files}):
        lines_of_code = 0
        code_texts = []
        libs = []
        nest_counts = []
        params = []
        assigns = []
        malformed = 0
        for (r, path), lines in sorted(files.items()):
            if r != repo or not path.lower().endswith(".py"):
                continue
            flag = False
            anchor = None
            loops = 0
            for line in physical_lines(lines, final):
                if line.startswith("def"):
                    m = regex.match(r"[^(]*\(([^)]*)\)", line)
                    if m and m.group(1):
                        pieces = m.group(1).split(",")
                        while pieces and pieces[-1] == "":
                            pieces.pop()
                        params.append(len(pieces))
                assigns.append(len(ASSIGN.findall(line)) if "=" in line else 0)
                stripped = line.lstrip("".join(chr(c) for c in range(0x21)))
                trimmed = stripped.rstrip("".join(chr(c) for c in range(0x21)))
                if line.startswith('"""'):
                    flag = not flag
                    kind = "fence"
                elif line.startswith("#"):
                    kind = "comment"
                elif flag:
                    kind = "docstring"
                elif trimmed == "":
                    kind = "blank"
                else:
                    kind = "code"
                if kind == "code":
                    lines_of_code += 1
                    code_texts.append(line)
                    if trimmed.startswith("import") or trimmed.startswith("from"):
                        pieces = line.rstrip(" ").split(" ")
                        if len(pieces) < 2:
                            malformed += 1
                        elif pieces[1].strip("".join(chr(c) for c in range(0x21))) and pieces[1] not in libs:
                            libs.append(pieces[1])
                    if trimmed.startswith("for"):
                        indent = len(line) - len(stripped)
                        if anchor is None:
                            loops += 1
                            if indent > 0:
                                anchor = indent
                        elif indent > anchor:
                            loops += 1
            nest_counts.append(loops)
        dup = None if not code_texts else (len(code_texts) - len(set(code_texts))) * 100.0 / len(code_texts)
        out[repo] = (
            lines_of_code,
            "[" + ",".join(libs) + "]",
            sum(nest_counts) / len(nest_counts) if nest_counts else 0.0,
            dup,
            sum(params) / len(params) if params else 0.0,
            sum(assigns) / len(assigns) if assigns else 0.0,
            malformed,
        )
    return out


file_lines = st.lists(st.sampled_from(VOCAB), min_size=0, max_size=25)
paths = st.sampled_from(["a.py", "pkg/B.PY", "pkg/__init__.py", "z/m.py", "notes.txt", "c.py"])
repos = st.sampled_from(["https://h.example/o/r1", "https://h.example/o/r2", "https://h.example/o/r3"])
corpora = st.dictionaries(st.tuples(repos, paths), file_lines, min_size=1, max_size=8)
endings = st.sampled_from(["\n", "\r\n", "\r"])


def to_rows(files, ending, final):
    rows = []
    start = dt.datetime(2026, 3, 1)
    for i, ((repo, path), lines) in enumerate(sorted(files.items())):
        text = ending.join(lines) + (ending if final and lines else "")
        fetch = 10 + int(repo[-1])
        rows.append((fetch, repo, start, path, text.encode("utf-8"), None))
    return rows


def report_map(spark, rows, partitions=None):
    df = spark.createDataFrame(rows, schemas.REPO_FILES)
    if partitions:
        df = df.repartition(partitions)
    got = Corpus(spark, "unused", repo_files=df).report.collect()
    return {
        r.repository_url: (
            r.numberOfLines, r.libraries, round(r.nestingFactor, 9),
            None if r.codeDuplication is None else round(r.codeDuplication, 9),
            round(r.averageParameters, 9), round(r.averageVariables, 9), r.malformed_import_lines,
        )
        for r in got
    }


def rounded(ref):
    return {
        k: (a, b, round(c, 9), None if d is None else round(d, 9), round(e, 9), round(f, 9), g)
        for k, (a, b, c, d, e, f, g) in ref.items()
    }


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(files=corpora, ending=endings, final=st.booleans())
def test_report_matches_sequential_rules(spark, files, ending, final):
    rows = to_rows(files, ending, final)
    got = report_map(spark, rows)
    assert got == rounded(reference_report(files, final))
    # Row order and partitioning do not matter.
    assert report_map(spark, list(reversed(rows)), partitions=3) == got
    # Copying every file to a second path doubles lines of code and keeps the means.
    copies = [(f, u, t, "copy/" + p, c, e) for (f, u, t, p, c, e) in rows]
    doubled = report_map(spark, rows + copies)
    for repo, figures in got.items():
        d = doubled[repo]
        assert d[0] == 2 * figures[0]
        assert d[2] == figures[2] and d[4] == figures[4] and d[5] == figures[5]
        assert d[3] is None or 0 <= d[3] < 100
