"""Token counts by greedy longest match, in time linear in the text.

Greedy word-piece splitting takes the longest piece of the vocabulary that a word starts with,
then the longest one that the rest starts with, and so on. Done naively, each piece re-reads
letters. An automaton over the vocabulary's trie reads every letter once: where a word leaves
the trie, the node's failure link leads to where the rest of it lies in the trie, and the node
knows how many pieces are complete by then. Only these counts are added up; no piece is built.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm.vocabulary import MULTILINGUAL, read_ranks, tokenizer_folder
from leadsmith.sources.tables import read_raw

ROOT = 0


class PieceCounter:
    """The automaton. Every single byte must be in the vocabulary, so that any word has pieces."""

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        self.step: dict[int, int] = {}  # node * 256 + byte -> child
        complete = {ROOT: False}
        for piece in vocabulary:
            node = ROOT
            for byte in piece:
                node = self.step.setdefault(node << 8 | byte, len(complete))
                complete.setdefault(node, False)
            complete[node] = node != ROOT
        if any(not complete.get(self.step.get(byte, ROOT)) for byte in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, child in self.step.items():
            children.setdefault(edge >> 8, []).append((edge & 255, child))
        self.fail, self.popped, self.rest = (array("q", bytes(8 * len(complete))) for _ in range(3))
        waiting = deque([ROOT])
        while waiting:  # parents first: a node's link follows from its parent's
            parent = waiting.popleft()
            for byte, node in children.get(parent, ()):
                if complete[node]:
                    self.fail[node], self.popped[node] = ROOT, 1
                else:
                    at, pieces = self.fail[parent], self.popped[parent]
                    while at << 8 | byte not in self.step:
                        at, pieces = self.fail[at], pieces + self.popped[at]
                    self.fail[node], self.popped[node] = self.step[at << 8 | byte], pieces
                self.rest[node] = self.popped[node] + self.rest[self.fail[node]]
                waiting.append(node)

    def count(self, word: bytes) -> int:
        """The number of pieces of ``word``."""
        step, node, pieces = self.step, ROOT, 0
        for byte in word:
            while (following := step.get(node << 8 | byte)) is None:
                pieces += self.popped[node]
                node = self.fail[node]
            node = following
        return pieces + self.rest[node]


def count_pieces(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` for every row of ``docs``.

    Words are separated by ASCII white space. Each is matched with one space before it, which
    is how the vocabulary marks the start of a word. Null and empty texts count zero, repeated
    rows are counted one by one, and further columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = pc.ascii_split_whitespace(pc.fill_null(b.column(1).cast(pa.large_string()), ""))
            coded, lengths = words.flatten().dictionary_encode(), pc.list_value_length(words).to_numpy()
            pieces = np.array([shared.value.count(b" " + w.encode()) if w else 0 for w in coded.dictionary.to_pylist()], dtype=np.int64)
            owner, codes = np.repeat(np.arange(b.num_rows), lengths), coded.indices.to_numpy()
            n_words, n_tokens = (
                np.bincount(owner, values[codes], minlength=b.num_rows).astype(np.int64) for values in (pieces > 0, pieces))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n_words), pa.array(n_tokens)], ["doc_id", "n_words", "n_tokens"])

    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return plain.mapInArrow(counted, "doc_id bigint, n_words bigint, n_tokens bigint")


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document in ``folder``, by the multilingual vocabulary."""
    return count_pieces(read_raw(spark, folder, "documents"), read_ranks(os.path.join(tokenizer_folder(), MULTILINGUAL)))
