import random

import xxhash

from sourcegauge.llm import simhash
from sourcegauge.llm.simhash import drop_near_duplicates, near_duplicate_groups


def fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest linked id of each id, comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= 4 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(5)
    base = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(200)]
    texts = [None, "", " \n", "One", "one", "a b c", "É a b c d", "é a b c d"]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(200)] = "x" * rng.randint(1, 9)
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in rows.items()} == prints
    expected = groups(prints)
    assert {i: r.component_id for i, r in rows.items()} == expected
    kept = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    assert kept == set(expected.values())


def test_links_of_random_neighbours_are_all_found(spark):
    rng = random.Random(6)
    prints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(300):
        near = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            near ^= 1 << bit
        prints.append(near)
    prints = dict(enumerate(dict.fromkeys(prints)))
    signed = [(i, p - 2**64 if p >> 63 else p, 1) for i, p in prints.items()]
    found = simhash.linked_groups(spark.createDataFrame(signed, "node long, fingerprint long, n_docs long"))
    found = {r.node: r.label for r in found.collect()}
    assert {i: found.get(i, i) for i in prints} == groups(prints)


def test_dense_group_is_not_joined_pair_by_pair(spark, monkeypatch):
    rng = random.Random(7)
    flips = [sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 3))) for _ in range(900)]
    prints = dict(enumerate(dict.fromkeys(0x0123456789ABCDEF ^ flip for flip in flips)))
    joined = []
    between = simhash.links_between_groups
    monkeypatch.setattr(simhash, "links_between_groups", lambda *a: joined.append(between(*a)) or joined[0])
    found = simhash.linked_groups(spark.createDataFrame([(i, p, 1) for i, p in prints.items()], "node long, fingerprint long, n_docs long"))
    assert {r.label for r in found.collect()} == {0} and found.count() == len(prints)
    linked_pairs = sum((a ^ b).bit_count() <= 4 for a in prints.values() for b in prints.values()) // 2
    assert linked_pairs > 50 * len(prints) and joined[0].count() < len(prints)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d e", 7), (2, "a b c d e", 8), (None, None, 9)], "doc_id long, text string, fingerprint int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.fingerprint for r in kept.collect()) == [7, 9]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_rows_of_one_id_are_judged_by_themselves(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (1, "quite another text than that"), (None, "x"), (None, "x")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == ["a b c d e", "quite another text than that", "x"]


def planned(step, monkeypatch, capsys):
    """The plans of all tables that ``step`` stores and of its result."""
    store = simhash.materialise
    monkeypatch.setattr(simhash, "materialise", lambda df, name: df.explain() or store(df, name))
    step().explain()
    return capsys.readouterr().out


def test_index_is_never_sent_to_the_driver(spark, monkeypatch, capsys):
    docs = spark.createDataFrame([(i, f"a b c d {i % 7} e f g") for i in range(50)], "doc_id long, text string")
    plans = planned(lambda: near_duplicate_groups(docs), monkeypatch, capsys)
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_dropping_copies_sends_no_groups_to_the_driver(spark, monkeypatch, capsys):
    docs = spark.createDataFrame([(i, f"a b c d {i % 7} e f g") for i in range(50)], "doc_id long, text string")
    groups = docs.selectExpr("doc_id as __row", "0L as fingerprint", "doc_id % 7 as component_id")
    monkeypatch.setattr(simhash, "near_duplicate_groups", lambda *_: groups)
    plans = planned(lambda: drop_near_duplicates(docs), monkeypatch, capsys)
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
