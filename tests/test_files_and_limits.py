"""File readers, row positions, number limits and company groups, on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from leadsmith.functions.phones import phone_as_integer, phone_lenient, phone_strict, repair_scientific
from leadsmith.operators.ordering import positions_within
from leadsmith.plans import pitch, review


def test_positions_hold_when_ranges_are_sampled_badly(spark, tmp_path):
    spark.range(0, 20_000, numPartitions=7).select(
        F.when(F.col("id") % 10 < 7, "DE").otherwise("AT").alias("g"), (F.col("id") * 7919 % 20_011).alias("seq"),
        F.repeat(F.lit("x"), 30).alias("more")).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    spark.conf.set("spark.sql.execution.rangeExchange.sampleSizePerPartition", "1")
    try:
        got = positions_within(rows, "g", "seq", "p", partitions=6).select("g", "seq", "p")
        want = rows.select("g", "seq", (F.row_number().over(Window.partitionBy("g").orderBy("seq")) - 1).cast("long").alias("p"))
        assert got.exceptAll(want).count() == 0 and got.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.execution.rangeExchange.sampleSizePerPartition")


def test_long_numbers_stay_exact(spark):
    cases = {"4.9E+20": "490000000000000000000", "1234.000000001": "", "1" * 35: "1" * 35, "4930.0": "4930", "+0049": "49",
             "4.93E+3": "4930", "4.9355E+3": "", "-12.": "-12", ".5": "", ".": "", "x1": "", "0.00": "0", "1200E-2": "12"}
    rows = spark.createDataFrame([(k, v) for k, v in cases.items()], "s string, want string")
    got = {r["s"]: r["got"] for r in rows.select("s", phone_as_integer("s").alias("got")).collect()}
    assert got == cases
    one = spark.createDataFrame([("4.9E+20",)], "s string").select(phone_strict("s"), phone_lenient("s")).first()
    assert tuple(one) == ("+490000000000000000000",) * 2
    long = {"4.9E+40": "49" + "0" * 39, "-1.25E+45": "-125" + "0" * 43, "1E+999": "1E+999", "12.9E-1": "1"}
    rows = spark.createDataFrame([(k,) for k in long], "s string")
    assert {r["s"]: r["got"] for r in rows.select("s", repair_scientific("s").alias("got")).collect()} == long


def test_pitch_rerun_keeps_rows_with_an_excerpt(spark):
    df = spark.createDataFrame([(1, "x", "done", "8,3"), (2, "x", "done", "7"), (3, "x", "", "5")],
                               "seq long, sales_pitch string, dynamic_pitch_text string, lead_count string")
    assert [r["lead_count"] for r in pitch.extract_pitch_fields(df).orderBy("seq").collect()] == [None, 7, None]


def test_companies_follow_chains(spark):
    rng = random.Random(2)
    name = lambda: rng.choice([None, " ", *(f"Firm {i}" for i in range(25))])
    url = lambda: rng.choice([None, "", *(f"https://www.site{i}.de/" for i in range(40))])
    rows = [(i, name(), url(), url()) for i in range(60)]
    leads = spark.createDataFrame(rows, "seq long, company_name string, canonical_entry_url string, given_url string")
    keys = [{x for x in (f"n{n.strip()}" if n and n.strip() else None, f"u{a}" if a else None, f"u{b}" if b else None) if x} for _, n, a, b in rows]
    group = list(range(60))
    for _ in range(60):
        group = [min([group[i], *(group[j] for j in range(60) if keys[i] & keys[j])]) for i in range(60)]
    got = {r["seq"]: (r["company_id"], r["company_rows"]) for r in review.companies(leads).collect()}
    assert got == {i: (g, group.count(g)) for i, g in enumerate(group)}
