"""Repeated runs against a search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from leadsmith.llm import repeated_runs


def direct(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, 2 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("least", [2, 5, 12])
def test_maximal_pairs_are_the_runs(least):
    draw = random.Random(least)
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 4)):
            letters, period = draw.choice([1, 2, 3, 5]), draw.randint(1, 9)
            text = [draw.randrange(letters) for _ in range(draw.randint(1, 60))]
            looped = draw.randrange(len(text))
            texts.append([text[looped + (i - looped) % period] if i > looped + period else w for i, w in enumerate(text)])
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        want, before = [], 0
        for text in texts:
            want += [(start + before, length, period) for start, length, period in direct(text, least)]
            before += len(text)
        assert repeated_runs.maximal_runs(np.array(sum(texts, [])), owner, least) == want


def test_collapsed_texts(documents, odd_rows, monkeypatch):
    monkeypatch.setattr(repeated_runs, "GROUP_WORDS", 50)
    loop = "buy  now\tor never. "
    texts = {20: loop * 4 + "the end", 21: " ".join(["spam"] * 5000), 22: "intro " + loop * 2, 23: loop * 3}
    docs = documents([*odd_rows, *texts.items()])
    found = repeated_runs.collapse_runs(docs).collect()
    assert len(found) == len(odd_rows) + len(texts)
    got = {r["doc_id"]: (r["text"], [tuple(x) for x in r["runs"]]) for r in found}
    assert got[20] == ("buy now or never. the end", [(0, 16, 4)])
    assert got[21] == ("spam", [(0, 5000, 1)])
    assert got[22] == ("intro buy now or never. buy now or never.", [])  # too short for a run
    assert got[23] == ("buy now or never.", [(0, 12, 4)])
    assert got[10] == ("a\u00a0b c d's 12345 ☃☃ 中文", [])
    assert all(got[i][0] == "" for i in (1, 2, 3)) and got[None] == ("no id at all", [])
    assert repeated_runs.collapse_runs(docs.limit(0)).count() == 0


def test_the_longest_run_is_described(documents):
    rows = {r["doc_id"]: r for r in repeated_runs.run_digests(documents([(1, "a b " * 8 + "c d e " * 7), (2, "a b"), (3, None)])).collect()}
    assert [rows[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 16, 21, 3, 7000]
    assert rows[2]["n_runs"] == 0 and rows[2]["start"] is None and rows[2]["exponent_milli"] is None
    assert rows[3]["runs_sha256"] == rows[2]["runs_sha256"] != rows[1]["runs_sha256"]
