"""Archives and conversations, written and read back. All input is made up for the tests."""

import random

from sourcegauge.llm import warc
from sourcegauge.llm.chat import Template, format_conversations
from sourcegauge.llm.chat_digest import digest_conversations


def test_archives_read_back_record_by_record(spark, tmp_path):
    rows = [(1, "http://a/\r\nX: y", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", "é\r\n\r\nWARC/1.1" * 999), (5, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    linked = warc.with_revisits(pages, "page_id", "html")
    archives = warc.write_archives(linked, f"{tmp_path}/streams", "page_id", "url", "html")
    records = {r.record_id: r for r in warc.read_records(warc.normalise(archives, f"{tmp_path}/records")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in records.items()} == {
        "1": ("revisit", "5"), "2": ("revisit", "5"), "3": ("response", None), "4": ("response", None), "5": ("response", None),
    }
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (records[str(page)].payload_bytes, records[str(page)].payload_digest) == (len(payload), warc.payload_digest(payload))


def test_control_strings_in_messages_come_back():
    template, rng = Template(), random.Random(1)
    parts = ["#", "###", "<", "</turn>", "\\", " ", ": ", "a", "\n", "</tu", "rn>", " </turn>\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        role = rng.choice(["user", "assistant", "", "User", "x: y", "odd\\"])
        assert not any(c in template.escape(text) for c in template.controls)
        assert template.read("".join(s for s, _ in template.segments(role, text))) == (role, text)


def test_turn_order_and_loss_mask(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "</turn>"), (1, 2, "assistant", "b"), (2, 0, "assistant", None), (3, 0, None, "x")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    order = {(r.conv_id, r.turn): r.in_order for r in formatted.collect()}
    assert order == {(1, 0): True, (1, 1): True, (1, 2): False, (2, 0): False, (3, 0): False}
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in digest_conversations(formatted).collect()}
    assert digests == {1: (3, 8), 2: (1, 0), 3: (1, 0)}


def test_pages_may_name_what_they_refer_to_already(spark):
    pages = spark.createDataFrame([(1, "x", 9), (2, "x", 9), (3, "y", 9)], "page_id long, html string, refers_to long")
    found = warc.with_revisits(pages, "page_id", "html").collect()
    assert {r.page_id: r.refers_to for r in found} == {1: 2, 2: None, 3: None}
