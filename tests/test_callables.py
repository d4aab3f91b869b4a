"""Function report against Python's own parser and hand-counted sources."""

import ast
import inspect
import json.decoder
import textwrap

import pytest

from sourcegauge.operators import callables
from test_packages_and_queue import corpus


def lines_of(source):
    own = [(i, line) for i, line in enumerate(source.split("\n"), 1) if line.strip() and not line.startswith("#")]
    return [{"line_no": i, "indent": len(line) - len(line.lstrip()), "line": line} for i, line in own]


@pytest.mark.parametrize("module", [inspect, json.decoder, textwrap, ast])
def test_headers_are_read_as_by_the_parser(module):
    source = inspect.getsource(module)
    found = {f["line_no"]: (f["name"], f["n_params"]) for f in callables.functions_of(lines_of(source))}
    for node in ast.walk(ast.parse(source)):
        if isinstance(node, ast.FunctionDef | ast.AsyncFunctionDef):
            a = node.args
            n = len(a.posonlyargs + a.args + a.kwonlyargs) + bool(a.vararg) + bool(a.kwarg)
            assert found[node.lineno] == (node.name, n)


SOURCE = '''\
class A:
    async  def first(self, a=(1, 2), /, *, b="),(", c={'x': [3, 4]},  # not, these)
    ): # ends
        for i in a:
            async for j in b:
                pass

            def inner():
                for k in c: pass
        for z in a:
            x = 1
        return x
    def one_line(self): return 1
def open_end(a, (b
for q in r:
  for s in t:
    """
def spread(
    a=[v
  for v in w],
):
  for x in a:
    pass
pass
'''


def test_functions_of_a_file(spark):
    c = corpus(spark, {
        "one": {"a.py": SOURCE.replace("def open_end(a, (b\n", "").replace('    """\n', ""), "empty.py": "", "b.txt": "def f():\n"},
        "two": {"b.py": "def a(\n" * 3000 + "def b(x): pass\n" + "undefined\n", "c.py": '"""\ndef hidden():\n"""\n'},
    })
    rows = callables.function_report(c.features).collect()
    assert sorted((r.repository_url, r.line_no, r.name, r.n_params, r.n_lines, r.loop_depth) for r in rows) == [
        ("one", 2, "first", 4, 8, 2),
        ("one", 8, "inner", 0, 1, 1),
        ("one", 13, "one_line", 1, 0, 0),
        ("one", 16, "spread", 1, 2, 1),
        ("two", 3001, "b", 1, 0, 0),
    ]


def test_unclosed_header_is_left_out():
    assert [f["name"] for f in callables.functions_of(lines_of(SOURCE))][:3] == ["first", "inner", "one_line"]
    assert callables.functions_of([]) == []
