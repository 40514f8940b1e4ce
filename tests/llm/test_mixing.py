"""The mix takes each source near its target and no document more than twice."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from leadsmith.llm import source_mixing


def test_targets_reshare_what_is_cut_off():
    assert source_mixing.targets([100, 100, 100], [3, 1, 2], 450) == [200, 250 / 3, 500 / 3]
    assert source_mixing.targets([0, 10], [3, 1], 15) == [0, 15]
    assert source_mixing.targets([], [], 0) == []


def test_orders_are_permutations():
    for size in (1, 2, 3, 100, 1025):
        for key in (0, 7):
            got = source_mixing.shuffled(np.arange(size), size, np.full(size, key))
            assert sorted(got) == list(range(size))


def mix_rows():
    rows = [(i, " ".join(["word"] * (20 + i % 300)), ("a", "b", "c", None)[min(i % 7, 3)]) for i in range(900)]
    return rows + [(1000, None, "a"), (1001, "", "b"), (1002, "x " * 30_000, "c"), (1003, "same", "b"), (1003, "same", "b")]


def test_sources_come_near_their_targets(documents):
    docs = documents(mix_rows())
    got = source_mixing.words_taken(source_mixing.plan_mix(docs, block_words=64)).collect()
    assert len(got) == len(mix_rows())
    source_of = {r[0]: r[2] for r in mix_rows()}
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source_of[r["doc_id"]]] += r["taken"]
        target[source_of[r["doc_id"]]] = r["target"]
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in got)) < 1e-3
    for source, want in target.items():
        assert abs(taken[source] - want) <= 0.05 * want + 64
    again = source_mixing.words_taken(source_mixing.plan_mix(docs.repartition(5), block_words=64)).collect()
    assert Counter(got) == Counter(again)


def test_parts_hold_the_words_that_were_counted(documents):
    rows = [r for r in mix_rows() if r[0] != 1003]
    docs = documents(rows)
    mix = source_mixing.plan_mix(docs, block_words=64)
    want = {r["doc_id"]: r["taken"] for r in source_mixing.words_taken(mix).collect() if r["taken"]}
    parts = source_mixing.mixed_texts(docs, mix)
    assert sorted(parts.columns) == sorted({*docs.columns, "shard", "slot"})
    words = Counter()
    for r in parts.collect():
        words[r["doc_id"]] += len(re.findall(source_mixing.WORD, r["text"]))
    assert words == Counter(want)


def test_words_taken_equal_a_direct_count(documents):
    rows = [(i, "word " * (i * 37 % 91), "ab"[i % 2]) for i in range(60)]
    mix = source_mixing.plan_mix(documents(rows), block_words=16)
    layout, uses = defaultdict(list), defaultdict(Counter)
    for r in mix.rows.collect():
        layout[r["source_no"]].append((r["run"], r["row"], r["doc_id"], r["size"]))
    slots = mix.slots.collect()
    for r in slots:
        uses[r["source_no"]][r["block"]] += 1
    want = Counter()
    for source, docs in layout.items():
        assert {d[0] for d in docs} == {0}  # so few words make one run
        words = [doc_id for _, _, doc_id, size in sorted(docs) for _ in range(size)]
        length, taken = min(16, max(1, len(words) // source_mixing.LEAST_BLOCKS)), uses[source]
        for at, doc_id in enumerate(words):
            want[doc_id] += taken[at // length]
        blocks = -(-len(words) // length)
        # Every block is used as often as any other, or once more.
        assert set(taken) <= set(range(blocks)) and max(taken.values()) - min(taken[b] for b in range(blocks)) <= 1
        assert sorted(r["slot"] for r in slots if r["source_no"] == source) == list(range(sum(taken.values())))
    assert {r["doc_id"]: r["taken"] for r in source_mixing.words_taken(mix).collect()} == {i: want[i] for i, *_ in rows}


def test_small_sources_come_near_their_targets_too(documents):
    rows = [(i, "word " * (40 + i % 90), "abcd"[i % 4]) for i in range(200)]
    taken, target = Counter(), {}
    for r, source in zip(sorted(source_mixing.words_taken(source_mixing.plan_mix(documents(rows))).collect()), "abcd" * 50, strict=True):
        taken[source] += r["taken"]
        target[source] = r["target"]
    assert all(abs(taken[s] - want) <= 0.02 * want for s, want in target.items())


def test_parts_begin_with_their_white_space(documents):
    text = " \nfirst  second\tthird fourth " * 40
    docs = documents([(1, text)])
    mix = source_mixing.plan_mix(docs, share=1.0, block_words=7)
    parts = [r["text"] for r in source_mixing.mixed_texts(docs, mix).collect()]
    assert len(parts) > 20 and len("".join(parts)) == len(text)
    assert all(p[0].isspace() and p in text for p in parts)


def test_empty_table(documents):
    assert source_mixing.words_taken(source_mixing.plan_mix(documents([]))).count() == 0
