"""Classifiers keep their accuracy on documents that they did not learn from."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from leadsmith.llm import quality, toxicity
from leadsmith.llm.labelled import held_out, training_texts
from leadsmith.sources.tables import read_raw


@pytest.mark.parametrize(("module", "label", "score", "threshold", "least"), [
    (toxicity, "toxic", "toxicity", 0.5, 0.97), (quality, "quality", "quality", 0.3, 0.93)])
def test_held_out_accuracy(spark, data_root, module, label, score, threshold, least):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_raw(spark, folder, "documents"), read_raw(spark, folder, "labels")
    model = module.train(docs, labels, per_class=1500)
    unseen = docs.join(labels, "doc_id").where(held_out()).select("doc_id", "text", label)
    scorer = module.score_toxicity if module is toxicity else module.score_quality
    scored = scorer(unseen, model).join(unseen.select("doc_id", F.col(label).alias("label")), "doc_id").collect()
    right = sum((r[score] >= threshold) == (r["label"] == 1) for r in scored)
    assert len(scored) > 500
    assert right / len(scored) >= least


def test_pairs_of_terms_count():
    # Made-up terms: either alone is harmless, both together are toxic.
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(1200):
        one, two = rng.random() < 0.5, rng.random() < 0.5
        texts.append(" ".join([f"w{rng.randrange(40)}" for _ in range(5)] + ["insultish"] * one + ["groupish"] * two + [str(i)]))
        labels.append(int(one and two))
    model = toxicity.fit(texts, labels, epochs=40)
    both, one, two = model.score(pa.array(["insultish groupish", "insultish", "groupish"]))
    assert both > 0.5 > max(one, two)


def test_toxicity_adds_up_every_pair():
    rng = np.random.default_rng(4)
    model = toxicity.FactorizationMachine(
        -0.3, rng.normal(0, 0.2, toxicity.SLOTS), rng.normal(0, 0.2, (toxicity.SLOTS, 4)), rng.random(toxicity.SLOTS) < 0.7)
    texts = [None, "", "one", "Gr\u00fc\u00dfe an alle, alle Freunde!", "under_score 42 x", " ".join(f"word{i % 17}" for i in range(90))]
    for text, got in zip(texts, model.score(pa.array(texts)), strict=True):
        words = set(re.findall(r"\w+", (text or "").lower()))
        terms = words | {f"{w[:k]}*" for w in words for k in (4, 5) if len(w) >= k}
        slots = sorted({s for s in (xxh32_intdigest(t) % toxicity.SLOTS for t in terms) if model.used[s]})
        total = model.bias + sum(model.weights[s] for s in slots)
        for i, one in enumerate(slots):
            for other in slots[:i]:
                total += sum(model.factors[one] * model.factors[other])
        assert got == pytest.approx(1 / (1 + math.exp(-total)))


def test_quality_follows_compressed_sizes(spark, documents):
    good, bad = b"a calm and careful report of what was measured " * 3, b"CLICK now WIN win $$$ free free " * 4
    model = quality.CompressionModel(good, bad, 5.0, 0.25)
    texts = [None, "", "a careful report", "WIN free $$$", "what was measured \u00e4\u00f6 " * 700]
    got = {r["doc_id"]: r["quality"] for r in quality.score_quality(documents(list(enumerate(texts))), model).collect()}

    def size(piece, dictionary):
        packed = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False)
        return len(packed.compress(piece))

    for i, text in enumerate(texts):
        data = (text or "").encode()
        pieces = [data[at:at + 4096] for at in range(0, len(data), 4096)]
        with_good, with_bad = sum(size(p, good) for p in pieces), sum(size(p, bad) for p in pieces)
        evidence = (with_bad - with_good) / (with_bad + with_good) if pieces else 0
        assert got[i] == pytest.approx(1 / (1 + math.exp(-(5 * evidence + 0.25))))


@pytest.mark.parametrize("module", [toxicity, quality])
def test_odd_rows_and_missing_labels(spark, documents, odd_rows, module):
    docs = documents(odd_rows)
    labels = spark.createDataFrame([(4, None, None), (None, 1, 1), (99, 1, 0)], "doc_id bigint, quality int, toxic int")
    scorer = module.score_toxicity if module is toxicity else module.score_quality
    scored = scorer(docs, module.train(docs, labels)).collect()
    assert len(scored) == len(odd_rows)
    assert all(0 <= r[1] <= 1 for r in scored)
    assert scorer(documents([]), module.train(docs, labels)).count() == 0


def test_sample_is_bounded_and_leaves_out_held_out_rows(spark, documents):
    docs = documents([(i, f"text {i}") for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(200)] * 2, "doc_id bigint, quality int, toxic int")
    texts, values = training_texts(docs, labels, "quality", 30, 100)
    assert sorted(values) == [0] * 30 + [1] * 30
    hidden = {r["text"] for r in docs.where(held_out()).collect()}
    assert hidden and not hidden & set(texts)


def test_long_texts_give_a_piece_to_the_sample(spark, documents):
    long = {i: "".join(f"{i}:{n} " for n in range(100)) for i in range(200)}
    labels = spark.createDataFrame([(i, i % 2, 0) for i in long], "doc_id bigint, quality int, toxic int")
    texts, values = training_texts(documents(list(long.items())), labels, "quality", 30, 100)
    assert sorted(values) == [0] * 30 + [1] * 30
    assert all(len(t) == 100 and any(t in whole for whole in long.values()) for t in texts)
    assert len({t.split(":")[-1] for t in texts}) > 10


def test_only_toxic_documents_go(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = read_raw(spark, folder, "documents"), read_raw(spark, folder, "labels")
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns
    ids = {r["doc_id"] for r in left.collect()}
    clean = {r["doc_id"] for r in labels.where("toxic = 0").collect()}
    assert len(clean - ids) <= 0.02 * len(clean)
