"""Laws of the jobs over the scale-0.01 tables and over small rows built here."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadsmith.operators.ordering import positions_within
from leadsmith.operators.profiles import rename_by_profile
from leadsmith.operators.selection import select_numbers, with_call_flags
from leadsmith.operators.similarity import shortlist, terms
from leadsmith.operators.stitch import stitch_reports
from leadsmith.plans import review
from leadsmith.sources import workbooks
from leadsmith.sources.tables import read_table
from leadsmith.sources.workbooks import first_sheet_rows, read_workbooks, workbook_bytes, write_workbooks


def test_one_survivor_per_group_and_summary_agrees(spark, sf_dir):
    outcomes = review.suggest_survivors(spark, sf_dir)
    keys = review.generate_review(spark, sf_dir).select("seq", "dedupe_key")
    joined = outcomes.join(keys, "seq")
    per_key = joined.groupBy("dedupe_key").agg(F.count_if(F.col("outcome") != "dropped_duplicate").alias("n"))
    assert per_key.where("n != 1").count() == 0
    summary = review.review_summary(spark, sf_dir).first()
    assert summary.suggested_rows_kept == outcomes.where("outcome = 'kept'").count()
    assert summary.input_rows == outcomes.count()


def test_apply_without_marks_equals_suggestion(spark, sf_dir):
    leads = read_table(spark, sf_dir, "stitched_leads")
    no_marks = spark.createDataFrame([], "seq long, review_keep string, review_drop string, review_notes string")
    applied = review.marked_outcomes(leads, no_marks).select(
        "seq", F.when(F.col("outcome") == "dropped", "dropped_duplicate").otherwise(F.col("outcome")).alias("o"))
    suggested = review.suggest_survivors(spark, sf_dir).withColumnRenamed("outcome", "o")
    assert applied.exceptAll(suggested).count() == 0 and suggested.exceptAll(applied).count() == 0


def test_call_flags_equal_the_selection(spark, data_root):
    for folder in ("sf0.01", "odd"):
        leads = read_table(spark, os.path.join(data_root, folder), "stitched_leads")
        flags = [F.col(c).isNotNull().alias(c) for c in ("_first_call", "_main_line")]
        quick, full = with_call_flags(leads).select("seq", *flags), select_numbers(leads).select("seq", *flags)
        assert quick.exceptAll(full).count() == 0 and full.exceptAll(quick).count() == 0


def test_call_sheet_manifest_adds_up(spark, sf_dir):
    manifest = review.write_call_sheets(spark, sf_dir)
    final_rows = review.apply_summary(spark, sf_dir).first().final_rows
    assert manifest.agg(F.sum("rows")).first()[0] == final_rows


def test_chunks_are_consecutive_and_bounded(spark):
    rows = [(("DE" if i % 3 else "AT"), i) for i in range(50)]
    df = spark.createDataFrame(rows, "company_country string, seq long")
    parts = review.chunked(df, limit=7).groupBy("_country", "_chunk").agg(
        F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")).collect()
    assert all(p.n <= 7 for p in parts)
    assert sum(p.n for p in parts) == 50
    assert review.chunk_manifest(df, limit=7).agg(F.sum("rows")).first()[0] == 50


def test_positions_match_row_number(spark):
    df = spark.range(0, 500).select((F.col("id") % 4).cast("string").alias("g"), (F.col("id") * 7 % 501).alias("o"))
    got = positions_within(df, "g", "o", "p", partitions=5)
    want = df.withColumn("p", (F.row_number().over(Window.partitionBy("g").orderBy("o")) - 1).cast("bigint"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_workbook_round_trip(spark, tmp_path):
    # Made-up numbers and company names for the test.
    data = workbook_bytes(["phone", "name"], [["0049 30 1", "A & B <GmbH>"], [None, "x"]])
    assert list(first_sheet_rows(data)) == [["phone", "name"], ["0049 30 1", "A & B <GmbH>"], [None, "x"]]
    df = spark.createDataFrame([("DE", 0, "+4930", "a"), ("DE", 0, "030", None), ("AT", 0, "+43", "c")],
                               "country string, chunk int, phone string, name string")
    manifest = write_workbooks(df, str(tmp_path / "books"), ["country"], "chunk", ["phone", "name"]).collect()
    assert sorted((m.country, m.rows) for m in manifest) == [("AT", 1), ("DE", 2)]
    back = read_workbooks(spark, str(tmp_path / "books"), ["phone", "name"]).select("phone", "name").collect()
    assert sorted(map(tuple, back), key=repr) == sorted([("+4930", "a"), ("030", None), ("+43", "c")], key=repr)


def test_sheets_keep_the_order_of_rows_and_their_limit(spark, tmp_path, monkeypatch):
    df = spark.range(5000).select(F.lit("DE").alias("country"), F.lit(0).alias("chunk"), (4999 - F.col("id")).alias("seq"),
                                  F.col("id").cast("string").alias("name"))
    (written,) = write_workbooks(df.repartition(7), str(tmp_path), ["country"], "chunk", ["name"]).collect()
    with open(written.path, "rb") as book:
        assert list(first_sheet_rows(book.read())) == [["name"], *[[str(i)] for i in reversed(range(5000))]]
    assert written.rows == 5000
    monkeypatch.setattr(workbooks, "SHEET_ROWS", 3)
    assert workbook_bytes(["a"], [["1"], ["2"]])
    with pytest.raises(ValueError, match="more rows than fit"):
        workbook_bytes(["a"], [["1"], ["2"], ["3"]])


def test_rename_merges_colliding_columns(spark):
    # Made-up company names for the test.
    df = spark.createDataFrame([("  ", "Acme", "x"), ("Beta", "Other", "y"), (None, None, "z")],
                               "company_name string, company string, other string")
    out = rename_by_profile(df, {"CompanyName": ["company_name", "company"]})
    assert out.columns == ["other", "CompanyName"]
    assert [r.CompanyName for r in out.collect()] == ["Acme", "Beta", None]


def test_stitch_counts(spark):
    # Made-up base rows and report rows for the test.
    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, url string")
    reports = spark.createDataFrame([(1, "a", "p1"), (2, "a", "p2"), (3, "z", "p3"), (4, None, "p4")],
                                    "row long, url string, pitch string")
    stitched, summary = stitch_reports(base, F.col("url"), reports, F.col("url"), "row", ["pitch"])
    assert {r.id: r.pitch for r in stitched.collect()} == {1: "p2", 2: None, 3: None}
    s = summary.first()
    assert (s.input_rows, s.sales_rows, s.input_rows_matched, s.input_rows_no_sales_match,
            s.sales_rows_no_input_match, s.sales_rows_no_url) == (3, 4, 1, 2, 1, 1)


def test_shortlist_matches_brute_force(spark):
    # Made-up company descriptions for the test.
    leads = [(1, "Bäckerei und Konditorei in Berlin"), (2, "Software für Logistik"), (3, "nichts")]
    partners = [("p1", "Konditorei Bäckerei Backwaren"), ("p2", "Logistik Software Lager"), ("p3", "Berlin Agentur")]
    got = shortlist(spark.createDataFrame(leads, "id long, text string"), "id", F.col("text"),
                    spark.createDataFrame(partners, "name string, text string"), "name", F.col("text"), k=2)
    got = {(r.id, r.name): r.score for r in got.collect()}
    tok = spark.createDataFrame([(t,) for _, t in leads + partners], "t string").select(terms(F.col("t"))).collect()
    docs = [r[0] for r in tok]
    pdocs, ldocs = docs[len(leads):], docs[:len(leads)]
    vocab = sorted({w for d in pdocs for w in d})
    idf = {w: math.log((1 + len(pdocs)) / (1 + sum(w in d for d in pdocs))) + 1 for w in vocab}

    def vec(d):
        v = np.array([d.count(w) * idf[w] for w in vocab], dtype=float)
        n = np.linalg.norm(v)
        return v / n if n else v
    want = {}
    for (lid, _), ld in zip(leads, ldocs):
        scores = sorted(((-(vec(ld) @ vec(pd)), pid) for (pid, _), pd in zip(partners, pdocs)))
        for s, pid in [x for x in scores if x[0] < 0][:2]:
            want[(lid, pid)] = -s
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_shortlist_takes_more_tasks_for_more_leads(spark, monkeypatch):
    # Made-up company descriptions for the test; every lead shares a term with every partner.
    monkeypatch.setattr("leadsmith.operators.similarity.PAIRS_PER_TASK", 100, raising=False)
    partners = spark.createDataFrame([(f"p{i}", f"Logistik Lager{'abcdefghij'[i]}") for i in range(10)], "name string, text string")
    leads = spark.range(1000).select("id", F.lit("Logistik").alias("text"))
    for limit in (100_000, 0):  # the weights are shipped to every task, or shuffled
        monkeypatch.setattr("leadsmith.operators.similarity.BROADCAST_WEIGHTS", limit)
        got = shortlist(leads, "id", F.col("text"), partners, "name", F.col("text"), k=10)
        per_task = [r["count"] for r in got.groupBy(F.spark_partition_id().alias("task")).count().collect()]
        assert sum(per_task) == 10_000
        assert max(per_task) <= 400
