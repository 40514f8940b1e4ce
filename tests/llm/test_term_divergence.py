"""The transducer against a sorted list, and divergences against a direct computation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from leadsmith.llm import term_divergence
from leadsmith.llm.term_divergence import Transducer


def test_transducer_numbers_terms_in_order():
    draw = random.Random(2)
    for _ in range(100):
        terms = sorted({bytes(draw.choices(b"abc\xc3\xa9", k=draw.randint(1, 6))) for _ in range(draw.randint(0, 80))})
        asked = [*terms, b"zz", b"a", b"", b"abca"]
        draw.shuffle(asked)
        assert Transducer.of(terms, 7).places(pa.array(asked, pa.binary())).tolist() == [
            terms.index(t) + 7 if t in terms else -1 for t in asked]


def test_equal_endings_are_shared():
    endings = [b"ation", b"ations", b"ing", b"ings"]
    one, many = (Transducer.of(sorted(a + e for a in starts for e in endings)) for starts in ([b"b"], [b"b", b"c", b"d", b"f"]))
    assert len(many.final) == len(one.final)


def direct(rows, least):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = []
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]
        own = {s: c for (other, s), c in counts.items() if other == lang}
        own_shares = {}
        for source, c in [*own.items(), (None, sum(own.values(), Counter()))]:
            total = sum(c[t] for t in kept) + 2 * len(kept)
            own_shares[source] = {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        def apart(a, b, term):
            p, q = own_shares[a][term], own_shares[b][term]
            return (p - q) ** 2 // (p + q)

        for source, c in own.items():
            pairs = [(-sum(apart(source, o, t) for t in kept), o) for o in own if o != source]
            terms = [(-apart(source, None, t), t) for t in kept if c[t] and own_shares[source][t] > own_shares[None][t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


def test_divergence_equals_a_direct_computation(spark):
    draw = random.Random(3)
    words = ["Ab", "aB", "c's", "d-e", "é", "É", "中文", "x1y", *(a + b for a in "bcdfg" for b in "aeiou")]
    rows = [(" ".join(draw.choices(words, k=draw.randint(0, 30))), draw.choice(["en", "de", None]), draw.choice(["s", "t", "u", None, ""]))
            for _ in range(150)]
    rows += [(None, "en", "only null"), ("rare", "fr", "s"), ("rare", "fr", "t"), ("", "it", "alone"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], "text string, lang string, source string, place bigint, term string, n string")
    got = [tuple(r) for r in term_divergence.source_divergence(docs, 4, slice_terms=7, per_pass=2, block_terms=5).collect()]
    assert sorted(got) == direct(rows, 4)
    assert term_divergence.source_divergence(docs.limit(0)).count() == 0
