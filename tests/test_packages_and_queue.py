"""External packages, copied blocks and the published queue against plain programs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sourcegauge import schemas
from sourcegauge.operators import packages
from sourcegauge.plans import outputs
from sourcegauge.plans.corpus import Corpus
from sourcegauge.operators.duplicates import block_duplication
from sourcegauge.sinks import publishing
from sourcegauge.sources.intake import read_url_stream


def corpus(spark, files):
    """A corpus of ``{url: {path: text}}``."""
    rows = [(i, url, None, path, text.encode(), None) for i, (url, tree) in enumerate(files.items()) for path, text in tree.items()]
    return Corpus(spark, "", repo_files=spark.createDataFrame(rows, schemas.REPO_FILES).withColumn("fetched_at", F.current_timestamp()))


@pytest.mark.parametrize("line, found", [
    ("import numpy", ["numpy"]),
    ("import a.b as c, d , e.f;import g", ["a", "d", "e", "g"]),
    ("from x.y import z", ["x"]),
    ("  from x import(y)", ["x"]),
    ("try: import q", ["q"]),
    ("if a: from b import c; import d", ["b", "d"]),
    ("from . import x", []),
    ("from .x import y", []),
    ("import a b", []),
    ("import 3d", []),
    ("important = 1", []),
    ("from the server", []),
    ("from a importer", []),
    ("import größe, été.x", ["größe", "été"]),
    ("x = 'import a'", []),
])
def test_packages_of_a_line(spark, line, found):
    row = spark.createDataFrame([(line,)], "text string").select(packages.packages_in("text").alias("p")).first()
    assert row.p == found


def test_external_libraries_leave_out_standard_and_own_modules(spark):
    c = corpus(spark, {
        "one": {
            "src/tool/main.py": "import os, numpy  # import hidden\nimport tool.x, helpers\nimport yaml \\\n  , attr\nfrom a.b \\\n import c\n",
            "helpers.PY": '"""\nimport quoted\n"""\nimport numpy.linalg\nimport Zope\n',
            "docs/readme.md": "import nothing\n",
        },
        "two": {"readme.md": "import b\n"},
        "three": {"b.py": "import a\nimport docs\n"},
    })
    found = packages.external_libraries(c.features, c.python_files, c.repositories).collect()
    assert {r.repository_url: r.external_libraries for r in found} == {
        "one": ["Zope", "a", "attr", "numpy", "yaml"], "two": [], "three": ["a", "docs"],
    }


def copied_lines(tree):
    """Code lines and those in repeated blocks of four, for files without docstrings."""
    seen, repeated, total = set(), 0, 0
    for path in sorted(tree):
        code = [line for line in tree[path].split("\n") if line.strip() and not line.startswith("#")]
        total += len(code)
        marked = set()
        for i in range(len(code) - 3):
            block = tuple(code[i : i + 4])
            marked |= set(range(i, i + 4)) if block in seen else set()
            seen.add(block)
        repeated += len(marked)
    return total, repeated


def test_block_duplication_matches_reading_line_by_line(spark):
    rng = random.Random(12)
    text = lambda n: "\n".join(rng.choices(["a", "b", " a", "", "# c"], [5, 5, 1, 2, 1], k=n))
    trees = {f"r{i}": {f"{name}.py": text(rng.randint(0, 30)) for name in "bBaé"} for i in range(12)} | {"none": {"x.txt": "a\n" * 9}}
    c = corpus(spark, trees)
    for row in block_duplication(c.features, c.repositories).collect():
        n, repeated = copied_lines({p: t for p, t in trees[row.repository_url].items() if p.endswith(".py")})
        assert (row.n_code_lines, row.n_repeated) == (n, repeated)
        assert row.block_duplication == (pytest.approx(repeated * 100 / n) if n else None)


def test_stopped_upload_goes_on_where_it_was(spark, tmp_path, monkeypatch):
    queue = str(tmp_path / "queue")
    urls = [f"https://h.example/o/{i % 40} é" for i in range(95)]
    listed = spark.createDataFrame([(u, 3 * i + 2) for i, u in enumerate(urls)], "repository_url string, seq long")
    publish = lambda name: publishing.publish_url_batches(spark, listed, queue, name, batch_size=10, partitions=3, batches_per_append=2)

    def stops_at_third(spark, folder, make):
        if folder.endswith("append=2"):
            raise KeyboardInterrupt
        return outputs.write_once(spark, folder, make)

    monkeypatch.setattr(publishing, "write_once", stops_at_third)
    with pytest.raises(KeyboardInterrupt):
        publish("first")
    assert publishing.read_queue(spark, queue).count() == 40
    monkeypatch.undo()
    rows = publish("first").orderBy("seq").collect()
    assert [(r.seq, r.batch_no, r.topic, bytes(r.value).decode()) for r in rows] == [(3 * i + 2, i // 10 + 1, "users", u) for i, u in enumerate(urls)]
    publish("first")
    read = lambda: sorted(r.repository_url for r in read_url_stream(publishing.read_queue(spark, queue)).collect())
    assert read() == sorted(urls)
    publish("second")
    assert read() == sorted(urls * 2)
    assert publishing.publish_url_batches(spark, listed.limit(0), queue, "empty").count() == 0


@pytest.mark.parametrize("line, name", [
    ("numpy", "numpy"), (" Foo.-Bar == 1 # why", "Foo.-Bar"), ("a[extra]>=2", "a"), ("a ; python_version > '3'", "a"),
    ("a @ https://h.example/a.zip", "a"), ("a~=1", "a"), ("a!=1", "a"), ("a=1", None), ("a b", None), ("a-", None), ("-r other.txt", None),
    ("git+https://h.example/a", None), ("# a", None), ("", None), ("3to2(>1)", "3to2"), ("é", None),
])
def test_declared_packages_of_a_line(spark, line, name):
    c = corpus(spark, {"one": {"requirements.txt": line}})
    assert [r.package for r in packages.declared_packages(c.snapshot).collect()] == [name] * (name is not None)


def test_dependency_audit_compares_imports_with_requirements(spark):
    c = corpus(spark, {
        "one": {"a.py": "import numpy, os, own\nimport Foo_Bar, foo__bar\n", "own.py": "", "requirements.txt": "NumPy>1\r\nunused\n", "x/requirements.txt": "foo.bar\nunused\n", "dev-requirements.txt": "other\n"},
        "two": {"requirements.txt": "b\n"},
        "three": {"a.py": "x = 1\n"},
    })
    rows = packages.dependency_audit(c.features, c.python_files, c.snapshot).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("one", "foo_bar", True, True), ("one", "numpy", True, True), ("one", "unused", False, True), ("two", "b", False, True),
    ]
