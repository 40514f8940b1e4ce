"""Byte-level BPE encoding that encodes each distinct word of the corpus once.

Text is split into pre-tokens, which BPE encodes independently, and a corpus repeats the same
ones over and over. Each task numbers the distinct pre-tokens of the documents it reads and
notes the documents as sequences of these numbers. The distinct pre-tokens, exploded with
their numbers, are shuffled by word, so that one task sees all uses of a word and encodes it
once. The ids go back to where the numbers came from, and the sequences turn into token ids.

What is shuffled are distinct words for each group of documents, not every word of the text. They
travel with a digest of their group, so ids never meet a document that they were not made for.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from leadsmith.llm.vocabulary import MULTILINGUAL, read_ranks, tokenizer_folder
from leadsmith.sources.tables import read_raw

# How the rank files' tokenizer splits text: contractions, then runs of letters, digits or
# other signs with one leading space, then white space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP_WORDS = 1_000_000
GROUP_LENGTH = 20_000_000


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        found = self[word] = len(self)
        return found


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (lengths.cumsum() - lengths), lengths)


def _pack(numbers: np.ndarray) -> bytes:
    """Compress numbers with their low bytes first: high bytes are nearly always zero."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8) if data else np.empty(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _digest(words: list[str]) -> str:
    return sha256("\0".join(words).encode("utf-8", "surrogatepass")).hexdigest()


SPLIT = pa.schema([("part", pa.int64()), ("doc_id", pa.int64()), ("numbers", pa.binary()), ("words", pa.list_(pa.string()))])


def _split(batches: Iterator[pa.RecordBatch], group_words: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, and after each group of documents one with their distinct words."""
    pattern, parts = regex.compile(PRE_TOKENS), count(TaskContext.get().partitionId() << 32)
    part, numbers, length = next(parts), Numbers(), 0

    def words() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"part": part, "words": list(numbers)}], SPLIT)

    for b in batches:
        rows = []
        for doc_id, text in zip(b.column(0), b.column(1), strict=True):
            used = pattern.findall(text.as_py() or "")
            sequence = np.fromiter(map(numbers.__getitem__, used), dtype=np.int64, count=len(used))
            rows.append({"part": part, "doc_id": doc_id.as_py(), "numbers": _pack(sequence) if used else b""})
            length += len(used)
            if len(numbers) >= group_words or length >= GROUP_LENGTH:
                yield pa.RecordBatch.from_pylist(rows, SPLIT)
                yield words()
                rows, part, numbers, length = [], next(parts), Numbers(), 0
        yield pa.RecordBatch.from_pylist(rows, SPLIT)
    yield words()


def _explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct word of each group, with its number, and one with their digest."""
    for b in batches:
        for part, words in zip(b.column(0), b.column(3), strict=True):
            if words.is_valid:
                n = len(words.values)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part, n), pa.array(np.arange(n, dtype=np.int32)), words.values], ["part", "number", "word"])
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()]), pa.array([-1], pa.int32()), pa.array([_digest(words.as_py())])],
                                                 ["part", "number", "word"])


def encode(docs: DataFrame, ranks: dict[bytes, int], group_words: int = GROUP_WORDS,
           then: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None, schema: str = "doc_id bigint, ids array<int>") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, for every row of ``docs``.

    Null and empty texts have no tokens. Repeated rows are encoded one by one, ids may be null
    or repeat, and further columns are not read. A task starts a new group of documents when
    theirs have ``group_words`` distinct words, which bounds its memory.

    Spark may have to compute ``docs`` twice, after a lost executor for example. If its rows then
    come in another order, the job fails; tables read from files keep theirs.

    ``then`` may turn each batch of the result into something smaller, of the given ``schema``,
    in the task that made it; the ids then need not leave that task.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    result = to_arrow_schema(T.StructType.fromDDL(schema))
    width = np.dtype("<u2") if max(ranks.values()) < 1 << 16 else np.dtype("<u4")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # The more documents a task reads, the fewer words it shares with others.
    tasks = max(2 * spark.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // 4)
    # Both uses of this table read the same shuffle files. Nothing is filtered or left out
    # before they do, or Spark would compute and store them twice.
    split = texts.coalesce(tasks).mapInArrow(
        lambda batches: _split(batches, group_words), "part bigint, doc_id bigint, numbers binary, words array<string>").repartition("part")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=shared.value, special_tokens={})
        last, ids = None, b""
        for b in batches:
            found = []
            for word in b.column(2).to_pylist():  # sorted, so that equal words follow each other
                if word != last:
                    last, ids = word, np.array(bpe.encode_ordinary(word), dtype=width).tobytes()
                found.append(ids)
            for at in np.flatnonzero(b.column(1).to_numpy() < 0):
                found[at] = b.column(2)[int(at)].as_py().encode()
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(found, pa.binary())], ["part", "number", "data"])

    words = split.mapInArrow(_explode, "part bigint, number int, word string")
    ids = words.repartition("word").sortWithinPartitions("word").mapInArrow(encoded, "part bigint, number int, data binary")

    def assembled(rows: pa.Table, ids: pa.Table) -> pa.Table:
        digest, *_ = ids.filter(pc.less(ids.column("number"), 0)).column("data").to_pylist()
        (words,) = rows.column("words").drop_null().to_pylist()
        if digest.decode() != _digest(words):
            raise RuntimeError("the documents came in another order when they were read again; write them to a table first")
        ids = ids.filter(pc.greater_equal(ids.column("number"), 0))
        data = ids.column("data").take(pc.sort_indices(ids.column("number"))).combine_chunks()
        lengths = pc.binary_length(data).to_numpy().astype(np.int64) // width.itemsize
        table, starts = np.frombuffer(b"".join(data.to_pylist()), dtype=width).astype(np.int32), lengths.cumsum() - lengths
        out = []
        for b in rows.filter(pc.is_null(rows.column("words"))).to_batches(max_chunksize=500):
            sequences = [_unpack(n.as_py()) for n in b.column("numbers")]
            lists = [table[ranges(starts[s], lengths[s])] for s in sequences]
            offsets = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            listed = pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *lists]))
            done = pa.RecordBatch.from_arrays([b.column("doc_id"), listed], ["doc_id", "ids"])
            out.append(then(done) if then else done)
        return pa.Table.from_batches(out, None if out else result)

    return split.groupBy("part").cogroup(ids.groupBy("part")).applyInArrow(assembled, schema)


class TokenTable:
    """What each token id stands for, laid end to end, so that a list of ids is one look-up."""

    def __init__(self, entries: list[bytes]) -> None:
        self.lengths = np.array([len(e) for e in entries])
        self.starts, self.flat = self.lengths.cumsum() - self.lengths, np.frombuffer(b"".join(entries), dtype=np.uint8)

    def of_ids(self, ids: np.ndarray) -> bytes:
        return self.flat[ranges(self.starts[ids], self.lengths[ids])].tobytes()


def token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each token, by id."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def id_lists(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.asarray(x.values) if x.is_valid else np.empty(0, np.int32) for x in column)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with its column ``ids`` replaced by ``data``, the bytes that they stand for.

    The table of token bytes is as large as the vocabulary, so every task joins it in memory.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes(ranks))
    others = [f for f in encoded.schema.fields if f.name != "ids"]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenTable(shared.value)
        for b in batches:
            data = [tokens.of_ids(ids) for ids in id_lists(b.column(b.num_columns - 1))]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(data, pa.binary())], [*b.schema.names[:-1], "data"])

    return encoded.select(*[f.name for f in others], "ids").mapInArrow(
        decoded, T.StructType([*others, T.StructField("data", T.BinaryType())]))


def encoding_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 digests of the ids, written as decimals with commas
    between them, and of the text that the ids decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(token_bytes(ranks))
    tables: list[TokenTable] = []  # made once for each worker process

    def digested(b: pa.RecordBatch) -> pa.RecordBatch:
        if not tables:
            tables.extend((TokenTable([b"%d," % i for i in range(len(shared.value))]), TokenTable(shared.value)))
        written, decoded = tables
        lists = list(id_lists(b.column("ids")))
        return pa.RecordBatch.from_pydict({
            "doc_id": b.column("doc_id"),
            "n_tokens": pa.array([len(ids) for ids in lists], pa.int64()),
            "ids_sha256": [sha256(written.of_ids(ids)[:-1]).hexdigest() for ids in lists],
            "decoded_sha256": [sha256(decoded.of_ids(ids)).hexdigest() for ids in lists],
        })

    return encode(docs, ranks, then=digested, schema="doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document in ``folder``, by the multilingual ranks."""
    return encoding_digests(read_raw(spark, folder, "documents"), read_ranks(os.path.join(tokenizer_folder(), MULTILINGUAL)))
