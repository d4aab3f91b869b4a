"""Fetches are limited, tried again, stored and never repeated."""

import os
import subprocess

import pytest

from sourcegauge import schemas
from sourcegauge.sources.intake import queue_records_stream
from sourcegauge.streaming import queue as Q


def git(*args, cwd):
    names = {f"GIT_{who}_{what}": "t" for who in ("AUTHOR", "COMMITTER") for what in ("NAME", "EMAIL")}
    subprocess.run(["git", *args], cwd=cwd, check=True, capture_output=True, env=os.environ | names)


def commit(folder, **files):
    """A commit of ``files`` on master, in a repository that is made if there is none."""
    if not folder.exists():
        folder.mkdir()
        git("init", "-q", "-b", "master", cwd=folder)
    for name, body in files.items():
        (folder / f"{name}.py").write_text(body)
    git("add", "-A", cwd=folder)
    git("commit", "-q", "-m", "change", cwd=folder)
    return f"file://{folder}"


def send(spark, folder, offset, *urls):
    rows = [(None, url and url.encode(), "users", 0, offset + i, None, 0) for i, url in enumerate(urls)]
    spark.createDataFrame(rows, schemas.URL_MESSAGES).coalesce(1).write.mode("append").parquet(str(folder))


def test_stream_fetches_repositories_as_their_urls_arrive(spark, tmp_path):
    queue, out = tmp_path / "queue", tmp_path / "out"
    done = spark.createDataFrame([("known",)], "repo_key string")

    def run():
        folders = [f"{out}/{name}" for name in ("files", "results", "quarantine", "checkpoint")]
        Q.stream_measured_repos(
            spark, queue_records_stream(spark, str(queue)), done, *folders, available_now=True, protocols="file"
        ).awaitTermination()
        return {r.repo_key: (r.numberOfLines, r.fetch_error is None) for r in Q.read_stream_reports(spark, f"{out}/results").collect()}

    one = commit(tmp_path / "one", a="import os\nx = 1\n")
    send(spark, queue, 0, one, None, "/", f"file://{tmp_path}/known", f"file://{tmp_path}/absent")
    assert run() == {"one": (2, True), "absent": (0, False)}
    # This one did not exist when the stream first ran.
    two = commit(tmp_path / "two", a="x = 1\ny = 2\nz = 3\n")
    send(spark, queue, 5, two, one, f"file://{tmp_path}/absent")
    expected = {"one": (2, True), "absent": (0, False), "two": (3, True)}
    assert run() == expected

    # As if the last batch had stopped between its fetch and its records. Its repository is gone
    # since, so a second fetch would fail.
    (tmp_path / "two").rename(tmp_path / "gone")
    last = max(int(name) for name in os.listdir(out / "checkpoint" / "commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (out / "checkpoint" / "commits" / name).unlink(missing_ok=True)
    written = out / "results" / f"batch={last}"
    before = {f: os.stat(written / f).st_mtime_ns for f in os.listdir(written)}
    assert run() == expected
    assert {f: os.stat(written / f).st_mtime_ns for f in os.listdir(written)} == before
    for name in (f"commits/{last}", f"commits/.{last}.crc"):
        (out / "checkpoint" / name).unlink(missing_ok=True)
    (written / "_SUCCESS").unlink()
    assert run() == expected


@pytest.mark.parametrize("url, host, path", [
    (" HTTPS://me@Git.Example:81/a/b.git\n", "git.example:81", "a/b.git"), ("git@h.example:a/b", "h.example", "a/b"),
    ("a/b", None, None), ("x@y/z:1", None, None), (None, None, None), ("ftp://h/", "h", ""),
])
def test_repository_addresses(spark, url, host, path):
    from sourcegauge.functions import text

    found = spark.createDataFrame([(url,)], "u string").select(text.repo_address("u").alias("a")).select("a.*").first()
    assert tuple(found) == (host, path)
