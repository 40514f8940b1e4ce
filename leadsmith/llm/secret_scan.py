"""Finding secrets in text: known shapes, and values that would be hard to guess.

Keys of known shape are matched by pattern. Passwords have no shape, but they stand where a
credential is expected, after "password:" for example. Not every such value is a secret; it may
be a plain word. So each is judged by how many guesses an attacker would need: the value is cut
into words, dates, repeats, keyboard walks and spans that only brute force finds, in the way
that makes the product of the guesses smallest. Values of less than six characters are never
beyond guessing and are not judged.
"""

from __future__ import annotations

import math
import os
import re
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm.spans import counted, listed, scan_texts
from leadsmith.llm.vocabulary import MULTILINGUAL, read_ranks, tokenizer_folder
from leadsmith.sources.tables import read_raw

# Base patterns: a named credential with its value, a cloud access key, a long hexadecimal run.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE, LEAST_ACCESS = 8, 16
KINDS = ("assign", "access", "hex", "guess")

# Where a credential is expected: more names and separators than above, any characters. A quoted
# value ends at its closing quote; without one on the same line, at the first blank.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|credentials?)["']?\s*+(?:=>|[:=]|\bis\b)\s*+"""
    r"""(?:"((?:[^"\\\r\n]|\\.){6,}+)"|'((?:[^'\\\r\n]|\\.){6,}+)'|["']?([^\s"']{6,}))""",
    re.IGNORECASE | re.ASCII)
HINTS = ("pass", "pwd", "secret", "token", "api", "credential")

YEAR, MONTH, DAY = r"(?:19|20)\d\d", r"(?:0?[1-9]|1[0-2])", r"(?:0?[1-9]|[12]\d|3[01])"
DATE = re.compile(rf"{YEAR}(?:([-./_]?){MONTH}\1{DAY})?|{DAY}([-./_]?){MONTH}\2(?:{YEAR}|\d\d)", re.ASCII)
DATE_LENGTHS = range(4, 11)
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SEGMENT_COST = 0.5


def keyboard_neighbours() -> set[str]:
    """Pairs of keys that lie side by side, in a row or between rows (each row is shifted)."""
    places = {key: (x + y / 2, y) for y, row in enumerate(KEY_ROWS) for x, key in enumerate(row)}
    return {a + b for a, (x, y) in places.items() for b, (u, v) in places.items() if a != b and abs(x - u) <= 1 and abs(y - v) <= 1}


NEIGHBOURS = keyboard_neighbours()


class WordRanks(dict[str, int]):
    """Words with their place by frequency."""

    @cached_property
    def longest(self) -> int:
        return max(map(len, self), default=0)


def word_ranks(ranks: dict[bytes, int]) -> WordRanks:
    """Words by frequency, from a tokenizer's ranks: tokens that start a word."""
    words = [t.decode("utf-8", "ignore").strip().lower() for t, _ in sorted(ranks.items(), key=lambda x: x[1]) if t[:1] == b" "]
    return WordRanks({w: n for n, w in reversed(list(enumerate((w for w in words if len(w) > 2 and w.isalpha()), 1)))})


def _letter_cost(c: str) -> float:
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def word_cost(word: str, rank: int) -> float:
    """Guesses for a word of the list: its rank, doubled for a capital or for each letter of mixed case."""
    return math.log10(rank + 1) + math.log10(2) * (0 if word == word.lower() else 1 if word[1:] == word[1:].lower() else len(word))


def repeat_cost(letter: str, length: int) -> float:
    return _letter_cost(letter) + math.log10(length)


def walk_cost(length: int) -> float:
    """Guesses for a keyboard walk: a start, a length, and a turn now and then."""
    return math.log10(47 * length) + 0.3 * length


def date_cost(length: int) -> float:
    return math.log10(200 if length == 4 else 73_000)


def guess_cost(value: str, words: WordRanks) -> float:
    """The base-10 logarithm of the guesses that the cheapest segmentation of ``value`` takes.

    Repeats and walks take three characters at least and may end anywhere. Inside one, another
    is begun only where that can be cheaper than to go on, so long runs take linear time.
    """
    low, n = value.lower(), len(value)
    best = [0.0] + [math.inf] * n
    brute = math.inf  # the cheapest way to be inside a brute-force span here

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost + SEGMENT_COST)

    repeat_until = walk_until = 0
    repeat_starts: list[int] = []
    walk_starts: list[int] = []
    for i in range(n):
        brute = min(brute, best[i] + SEGMENT_COST) + _letter_cost(value[i])
        best[i + 1] = min(best[i + 1], brute)
        for end in range(i + 3, min(n, i + words.longest) + 1):
            if (rank := words.get(low[i:end])) is not None:
                reach(end, best[i] + word_cost(value[i:end], rank))
        if value[i].isdigit():
            for length in DATE_LENGTHS:
                if i + length <= n and DATE.fullmatch(value, i, i + length):
                    reach(i + length, best[i] + date_cost(length))
        if repeat_until <= i:  # runs are measured once, from their start
            repeat_until, repeat_starts = i + 1, []
            while repeat_until < n and value[repeat_until] == value[i]:
                repeat_until += 1
        if all(best[i] < best[s] + math.log10((i + 3 - s) / 3) for s in repeat_starts):
            repeat_starts.append(i)
            for end in range(i + 3, repeat_until + 1):
                reach(end, best[i] + repeat_cost(value[i], end - i))
        if walk_until <= i + 1:
            walk_until, walk_starts = i + 1, []
            while walk_until < n and low[walk_until - 1:walk_until + 1] in NEIGHBOURS:
                walk_until += 1
        if all(best[i] < best[s] + math.log10((i + 3 - s) / 3) + 0.3 * (i - s) for s in walk_starts):
            walk_starts.append(i)
            for end in range(i + 3, walk_until + 1):
                reach(end, best[i] + walk_cost(end - i))
    return best[n]


def find_secrets(text: str, words: WordRanks, least_cost: float = 10.0) -> list[tuple[int, int, int]]:
    """Spans as (start, number of the kind in ``KINDS``, end), in order."""
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    low = text.lower()
    if any(hint in low for hint in HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
        found += [(m.start(m.lastindex), 3, m.end(m.lastindex)) for m in CONTEXT.finditer(text) if guess_cost(m[m.lastindex], words) >= least_cost]
    return sorted(found)


def scan_secrets(docs: DataFrame, words: WordRanks) -> DataFrame:
    """``doc_id`` and ``spans`` (an array of kind, start and end, by start) for every row.

    Positions count code points, ends are exclusive, and whole texts are read. Null and empty
    texts have no spans, repeated rows are scanned one by one, other columns are not read.
    """
    return scan_texts(docs, partial(find_secrets, words=words), KINDS)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of ``folder``: counts by kind, all spans, and a digest of
    those with a known shape."""
    words = word_ranks(read_ranks(os.path.join(tokenizer_folder(), MULTILINGUAL)))
    found = scan_secrets(read_raw(spark, folder, "documents"), words)

    counts = [counted(kind) for kind in KINDS]
    base = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select("doc_id", *counts[:3], F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"), counts[3])
