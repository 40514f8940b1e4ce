"""Token ids, piece counts and their round trips against the plain methods."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from leadsmith.llm import piece_counts, word_encoding
from leadsmith.llm.vocabulary import MULTILINGUAL, read_ranks, tokenizer_folder


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(tokenizer_folder(), MULTILINGUAL))


def test_ids_equal_those_of_the_whole_text(documents, odd_rows, ranks):
    bpe = tiktoken.Encoding("own", pat_str=word_encoding.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    want = sorted((repr(i), bpe.encode_ordinary(t or "")) for i, t, *_ in odd_rows)
    encoded = word_encoding.encode(documents(odd_rows), ranks)
    assert sorted((repr(r["doc_id"]), r["ids"]) for r in encoded.collect()) == want
    back = word_encoding.decode(encoded, ranks).collect()
    assert sorted((repr(r["doc_id"]), bytes(r["data"]).decode()) for r in back) == sorted((repr(i), t or "") for i, t, *_ in odd_rows)

    for r in word_encoding.encoding_digests(documents(odd_rows), ranks).collect():
        text = next(t or "" for i, t, *_ in odd_rows if i == r["doc_id"])
        ids = bpe.encode_ordinary(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_groups_of_documents_may_be_small(documents, ranks):
    # Enough distinct words to fill one group and start the next.
    rows = [(i, " ".join(f"{i}x{j}" for j in range(400))) for i in range(30)]
    bpe = tiktoken.Encoding("own", pat_str=word_encoding.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    docs = documents(rows)
    small = word_encoding.encode(docs.repartition(2), ranks, group_words=1000)
    assert {r["doc_id"]: r["ids"] for r in small.collect()} == {i: bpe.encode_ordinary(t) for i, t in rows}


def test_another_order_of_documents_is_noticed(spark, documents, ranks):
    # The order of the rows depends on when they are computed, and nothing that was shuffled is used twice.
    docs = documents([(i, f"word{i} and word{i * 7}") for i in range(50)]).coalesce(1)
    moving = docs.mapInArrow(lambda batches: (b.take(pa.array(np.random.default_rng().permutation(b.num_rows))) for b in batches), docs.schema)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        with pytest.raises(Exception, match="another order"):
            word_encoding.encode(moving, ranks).collect()
        assert word_encoding.encode(docs, ranks).count() == 50
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def greedy(word, vocabulary):
    pieces = 0
    while word:
        word = word[max(n for n in range(1, len(word) + 1) if word[:n] in vocabulary):]
        pieces += 1
    return pieces


def test_automaton_counts_the_longest_matches():
    single = {bytes([b]) for b in range(256)}
    vocabulary = single | {b"ab", b"abcde", b"cd", b"bcdf", b" ab", b"aa", b"aaaa"}
    counter = piece_counts.PieceCounter(sorted(vocabulary))
    for word in (b"", b"a", b"abcd", b"abcdf", b"abcdeab", b" abcdf", b"aaaaaaa", b"abcabcdabcdeabcdf", b"\xff\x00ab"):
        assert counter.count(word) == greedy(word, vocabulary), word
    with pytest.raises(ValueError):
        piece_counts.PieceCounter([b"ab"])


def test_document_counts_add_up(documents, odd_rows, ranks):
    rows = [r for r in odd_rows if len(r[1] or "") < 1000]
    want = sorted((repr(i), len((t or "").encode().split()), sum(greedy(b" " + w, ranks) for w in (t or "").encode().split())) for i, t, *_ in rows)
    got = piece_counts.count_pieces(documents(rows), ranks).collect()
    assert sorted((repr(r["doc_id"]), r["n_words"], r["n_tokens"]) for r in got) == want


def test_empty_tables(documents, ranks):
    assert word_encoding.encode(documents([]), ranks).count() == 0
    assert piece_counts.count_pieces(documents([]), ranks).count() == 0
