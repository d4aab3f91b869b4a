import os
import subprocess
import sys

import sourcegauge

JOB = """
import sys
sys.path.append(sys.argv[1])
from pyspark.sql import SparkSession
from sourcegauge.llm import additive, language, ppm, ranking, toxicity

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())

def importable(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("sourcegauge") is not None))

assert spark.range(1).mapInPandas(importable, "id long").first().id == 0
docs = spark.createDataFrame([(i, f"some text {i % 7} ab", "en", i % 2) for i in range(40)], "doc_id long, text string, lang string, label int")
docs = docs.withColumnsRenamed({"label": "toxic"})
assert language.identify(docs, language.train(docs)).count() == 40
assert toxicity.score(docs, toxicity.train(docs, docs)).count() == 40
assert ppm.score(docs, ppm.corpus_counts(docs)).count() == 40
assert additive.score(docs, additive.train(docs, docs, "toxic")).count() == 40
assert ranking.rank(docs, docs.limit(3).withColumnRenamed("doc_id", "item_id")).count() == 30
"""


def test_tasks_run_where_the_library_is_not_installed(tmp_path):
    root = os.path.dirname(os.path.dirname(sourcegauge.__file__))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", JOB, root, str(tmp_path / "shared")], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
