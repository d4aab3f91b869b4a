import pytest
from pyspark.sql import functions as F

from sourcegauge.functions import text

ASSIGN = [
    (0, ["x=1", "x==1", "x += 1", "x != 1", "x  = 1", "x = []", "d[k] = 1", ""]),
    (1, ["x = 1", "x == 1", "x+= 1", 'x = "s"', "a = b = c", "# y = 2", "é = ü"]),
    (2, ["a = 1; b = 2"]),
]

PARAMS = [
    (None, ["def f():", "def f(a,", "    def m(self, a):", "async def f(a):"]),
    (0, ["def f(,):"]),
    (1, ["def f( ):"]),
    (2, ["def f(a, b):", "def f(a,b,):", "def f(a=(1,2), b, c):"]),
    (3, ["def f(a,b, ):", "default = g(1, 2, 3)"]),
]

TOKENS = [
    ("import os", "os", False),
    ("import os.path as p", "os.path", False),
    ("from a.b import c", "a.b", False),
    ("from . import c", ".", False),
    ("import sys, re", "sys,", False),
    ("import sys,re", "sys,re", False),
    ("\timport json", "json", False),
    (" import json", "import", False),
    ("important = 1", "=", False),
    ("    import json", None, False),
    ("import  os", None, False),
    ("from_x=1", None, True),
    ("import ", None, True),
    ("import\tos", None, True),
]

KEYS = [
    ("https://example.com/acme/alpha", "alpha"),
    ("https://example.com/acme/alpha/", "alpha"),
    ("https://example.com/other/alpha", "alpha"),
    ("https://example.com/acme/alpha.git", "alpha.git"),
    ("https://example.com/acme/Alpha", "Alpha"),
    ("git@h:a/x.git", "x.git"),
    ("noslash", "noslash"),
    ("", ""),
    ("/", ""),
    ("//", ""),
]

SPLITS = [
    ("", []),
    ("a", ["a"]),
    ("a\n", ["a"]),
    ("\n", [""]),
    ("a\n\n", ["a", ""]),
    ("a\r\nb\rc", ["a", "b", "c"]),
    ("a\x0cb", ["a\x0cb"]),
    ("a b\x0bc\x85", ["a b\x0bc\x85"]),
]


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_assignment_count(spark):
    for expected, lines in ASSIGN:
        assert one_col(spark, lines, text.assignment_count) == [expected] * len(lines), lines


def test_assignment_count_long_word_is_fast(spark):
    # A data module of one very long word followed by a lone '='.
    line = "a" * 200_000 + " ="
    assert one_col(spark, [line], text.assignment_count) == [0]


def test_param_count(spark):
    for expected, lines in PARAMS:
        got = one_col(spark, lines, lambda c: F.when(text.is_def_line(c), text.param_count(c)))
        assert got == [expected] * len(lines), lines


def test_import_token(spark):
    lines = [t[0] for t in TOKENS]
    assert one_col(spark, lines, text.import_token) == [t[1] for t in TOKENS]
    assert one_col(spark, lines, text.import_malformed) == [t[2] for t in TOKENS]


def test_repo_key(spark):
    assert one_col(spark, [k[0] for k in KEYS], text.repo_key) == [k[1] for k in KEYS]


def test_split_physical_lines(spark):
    got = one_col(spark, [s[0] for s in SPLITS], text.split_physical_lines)
    assert got == [s[1] for s in SPLITS]


def test_indent_and_blank(spark):
    lines = ["\t x", "\x0c\x0cy", "\u00a0z", "   ", "", "a  "]
    assert one_col(spark, lines, text.indent) == [2, 2, 0, 3, 0, 0]
    assert one_col(spark, lines, text.is_blank) == [False, False, False, True, True, False]
    assert one_col(spark, lines, text.trimmed) == ["x", "y", "\u00a0z", "", "", "a"]


@pytest.mark.parametrize(
    "path,ext",
    [("README", ""), ("pkg/B.PY", "py"), ("x.py.bak", "bak"), (".hidden", ""), ("a/.h.py", "py"), ("name.", "")],
)
def test_file_extension(spark, path, ext):
    assert one_col(spark, [path], text.file_extension) == [ext]
