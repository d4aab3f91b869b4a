"""Module usage checked against Python's own parser, and by hand where Python rejects a line."""

import ast

from sourcegauge.operators.lines import line_features
from sourcegauge.operators.modules import imported_modules, module_usage
from sourcegauge.plans.corpus import Corpus


def _parsed_top_levels(line):
    """Modules imported by the line's own statements, None if it is not complete Python."""
    try:
        tree = ast.parse(line.strip())
    except SyntaxError:
        return None
    found = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            found |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and not node.level:
            found.add(node.module.split(".")[0])
    return found


def test_modules_match_python_parser(spark, small_tables):
    corpus = Corpus(spark, small_tables)
    got = {}
    for r in imported_modules(corpus.features).collect():
        got.setdefault((r.repository_url, r.path, r.line_no), set()).add(r.top_level)
    code = corpus.features.where("line_class = 'code'").select("repository_url", "path", "line_no", "line").collect()
    checked = 0
    for r in code:
        want = _parsed_top_levels(r.line)
        if want is None:
            continue
        checked += bool(want)
        assert got.get((r.repository_url, r.path, r.line_no), set()) == want, r.line
    assert checked > 100


# Made-up lines with the modules they import.
CASES = [
    ("from the server", set()),
    ("    import them later", set()),
    ("from now on we import nothing at all", set()),
    ("import", set()),
    ("import a,", set()),
    ("import 1a, b..c", set()),
    (">>> import doctest", set()),
    ("x = 'a; import no'; import yes", {"yes"}),
    ("import os; import sys", {"os", "sys"}),
    ("import os.path as p, re  # and; import more", {"os", "re"}),
    ("try: import json", {"json"}),
    ("except ImportError: from b.c import d; import e", {"b", "e"}),
    ("from wide.er import (", {"wide"}),
    ("from .near import x", set()),
    ("from . import x", set()),
    ("\timport\tülm", {"ülm"}),
    ("import first, \\\n    second", {"first", "second"}),
    ("from far \\\n  import \\\n  away", {"far"}),
    ("y = 1 + \\\n  2", set()),
    ("s = '" + "\\\\x; " * 20_000 + "'; import long", {"long"}),
    ("import " + ", ".join(f"m{i}" for i in range(5_000)), {f"m{i}" for i in range(5_000)}),
]


def test_single_statements(spark):
    rows = [("r", f"{i:02}.py", n, line) for i, (code, _) in enumerate(CASES) for n, line in enumerate(code.split("\n"), 1)]
    lines = spark.createDataFrame(rows, "repository_url string, path string, line_no int, line string")
    got = {}
    for r in imported_modules(line_features(lines)).collect():
        assert r.line_no == 1
        got.setdefault(int(r.path[:2]), set()).add(r.top_level)
    for i, (code, want) in enumerate(CASES):
        assert got.get(i, set()) == want, code[:80]


def test_module_usage_counts(spark, small_tables):
    corpus = Corpus(spark, small_tables)
    mods = imported_modules(corpus.features).collect()
    usage = {r.module: r for r in module_usage(corpus.features).collect()}
    for name, row in usage.items():
        rows = [m for m in mods if m.top_level == name]
        assert row.n_repos == len({m.repository_url for m in rows})
        assert row.n_files == len({(m.repository_url, m.path) for m in rows})
        assert row.n_lines == len({(m.repository_url, m.path, m.line_no) for m in rows})
