"""Exact and near copies against direct comparisons of all texts."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import defaultdict

import pytest
import xxhash

from leadsmith.llm import exact_dedup, near_copies
from leadsmith.operators.components import connected_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_copy_groups_equal_a_direct_grouping(documents, odd_rows):
    # One text holds most rows, so that it takes the path of frequent digests.
    rows = odd_rows + [(100 + i, "Boiler PLATE") for i in range(300)] + [(500 + i, f"pair {i // 2}") for i in range(60)]
    want = defaultdict(list)
    for doc_id, text, *_ in rows:
        want[hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()].append(doc_id)
    got = exact_dedup.copy_groups(documents(rows), frequent_share=0.1).collect()
    assert len(got) == len(rows)
    for r in got:
        group = want[r["text_sha256"]]
        keep = max((i for i in group if i is not None), default=None)
        assert r["doc_id"] in group
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(group), r["doc_id"] == keep)


def test_one_row_of_each_text_survives_with_all_columns(documents, odd_rows):
    docs = documents(odd_rows)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    texts = [(r["text"] or "").translate(LOWER) for r in left.collect()]
    assert sorted(texts) == sorted({(r[1] or "").translate(LOWER) for r in odd_rows})


def direct_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition(odd_rows):
    for _, text, *_ in odd_rows:
        assert near_copies.fingerprint(text) == direct_fingerprint(text)


def direct_components(values, max_bits):
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= max_bits:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [root(i) for i in range(len(values))]


@pytest.mark.parametrize(("crowd", "batch"), [(near_copies.CROWD, 10_000), (5, 10_000), (5, 4)])
def test_anchors_lose_no_link(spark, monkeypatch, crowd, batch):
    monkeypatch.setattr(near_copies, "CROWD", crowd)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    check_links(spark)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def check_links(spark):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(40):  # chains of values, each one to four bits from the one before
        v = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            values.add(v)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                v ^= 1 << bit
    for same in (0xABCD1234, 0xABCD1234 << 32):  # many values that agree in one half crowd its anchors
        for _ in range(60):
            v = same | rng.getrandbits(32) << (0 if same >> 32 else 32)
            values |= {v, v ^ 1 << rng.randrange(64), v ^ 7 << rng.randrange(61)}
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = near_copies.close_links(spark.createDataFrame([(v,) for v in signed], "bits bigint"), 3).collect()
    assert all(((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3 for a, b in links)
    parent = direct_components(values, 3)
    linked = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    got = [linked.get(v, v) for v in signed]
    for i in range(len(values)):
        for j in range(i):
            assert (parent[i] == parent[j]) == (got[i] == got[j])


def test_near_copy_groups_equal_a_direct_comparison(documents, odd_rows):
    rng = random.Random(3)
    rows = list(odd_rows)
    for base in range(6):
        words = [f"w{rng.randrange(5000)}" for _ in range(400)]
        for copy in range(5):
            changed = list(words)
            changed[rng.randrange(400)] = f"other{copy}"
            rows.append((1000 + 10 * base + copy, " ".join(changed)))
    component = direct_components([direct_fingerprint(r[1]) for r in rows], 3)
    least = {}
    for (doc_id, *_), c in zip(rows, component, strict=True):
        if doc_id is not None:
            least[c] = min(least.get(c, doc_id), doc_id)
    want = sorted((repr(r[0]), least.get(c)) for r, c in zip(rows, component, strict=True))
    docs = documents(rows)
    got = sorted((repr(r["doc_id"]), r["component_id"]) for r in near_copies.near_copy_groups(docs).collect())
    assert [g[0] for g in got] == [w[0] for w in want]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {None, *least.values()}


def test_empty_tables(documents):
    empty = documents([])
    assert exact_dedup.copy_groups(empty).count() == 0
    assert near_copies.near_copy_groups(empty).count() == 0
