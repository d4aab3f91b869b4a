"""Small hand-made repositories with hand-traced expected figures."""

import datetime as dt

A_PY = '''"""
def ghost(a, b, c):
x = 1
"""
# y = 2
import os
from a.b import c

def f(p, q):
    total = 0
    for i in p:
        for j in q:
            total += j
    for k in q:
        total = k
    return total
'''

B_PY = '''import os
import sys, re
def g():
    # note
    import json
    return total
'''

M_PY = '''for a in x:
for b in x:
  for c in x:
for d in x:
    format(d)
"""one-liner"""
z = 9
        for e in x:
'''

BASE = "https://example.com/acme/"

FILES = {
    "alpha": {"pkg/__init__.py": "", "notes.txt": "x = 1\n", "a.py": A_PY, "pkg/B.PY": B_PY},
    "beta": {"m.py": M_PY},
    "gamma": {"README.md": "# gamma\n"},
    "delta": {"d.py": "from_x=1\n"},
}

# (numberOfLines, libraries, nestingFactor, codeDuplication, averageParameters,
#  averageVariables, malformed_import_lines)
EXPECTED = {
    "alpha": (16, "[os,a.b,sys,]", 2 / 3, 12.5, 2.5, 4 / 22, 0),
    "beta": (5, "[]", 4.0, 0.0, 0.0, 0.125, 0),
    "gamma": (0, "[]", 0.0, None, 0.0, 0.0, 0),
    "delta": (1, "[]", 0.0, 0.0, 0.0, 0.0, 1),
}

FETCHED = dt.datetime(2026, 3, 2, 12, 0, 0)


def repo_files_rows(files=FILES, fetch_base=100, fetched_at=FETCHED):
    rows = []
    for i, (name, tree) in enumerate(sorted(files.items())):
        for path, content in sorted(tree.items()):
            rows.append((fetch_base + i, BASE + name, fetched_at, path, content.encode("utf-8"), None))
    return rows


def repo_files_frame(spark, rows=None):
    from sourcegauge import schemas

    return spark.createDataFrame(rows if rows is not None else repo_files_rows(), schemas.REPO_FILES)
