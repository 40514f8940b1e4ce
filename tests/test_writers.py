"""What the writers store, read back and compared with the job's own result."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadsmith.operators.selection import SLIM_COLUMNS
from leadsmith.plans import addresses, pitch, review
from leadsmith.sources.tables import read_table
from leadsmith.sources.workbooks import write_workbooks
from leadsmith.streaming.clean_stream import _firsts_of_batch


@pytest.fixture(scope="module")
def folder(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


def assert_equal(got, want) -> None:
    got = got.select(want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_address_lists(spark, folder, tmp_path):
    counts = addresses.write_deduplicated_list(spark, folder, f"{tmp_path}/unique").first()
    kept, removed = (spark.read.parquet(f"{tmp_path}/unique/{p}") for p in ("kept", "removed_duplicates"))
    assert_equal(kept, addresses.dedupe_list(spark, folder))
    assert_equal(removed, addresses.duplicate_rows(spark, folder))
    assert tuple(counts) == (kept.count() + removed.count(), kept.count(), removed.count())

    counts = addresses.write_suppressed_list(spark, folder, f"{tmp_path}/suppressed").first()
    assert_equal(spark.read.parquet(f"{tmp_path}/suppressed/kept"), addresses.suppress_list(spark, folder))
    assert spark.read.parquet(f"{tmp_path}/suppressed/suppressed").count() == counts.rows_removed


def test_review_tables(spark, folder, tmp_path):
    history = f"{tmp_path}/history"
    counts = review.write_review(spark, folder, f"{tmp_path}/review", history).first()
    table, suggested, no_phone = (
        spark.read.parquet(f"{tmp_path}/review/{p}") for p in ("review", "suggested", "suggested_no_usable_phone"))
    assert_equal(table, review.generate_review(spark, folder))
    assert {"review_keep", "review_drop", "review_notes", "first_call_number"} <= set(table.columns)
    assert (suggested.count(), no_phone.count()) == (counts.suggested_rows_kept, counts.suggested_rows_dropped_no_usable_phone)
    assert not {"review_keep", "dedupe_key", "recommended_keep"} & set(suggested.columns)

    counts = review.write_applied_review(spark, folder, f"{tmp_path}/applied", history).first()
    final = spark.read.parquet(f"{tmp_path}/applied/final")
    assert_equal(final.select("seq"), review.apply_review(spark, folder).where("outcome = 'kept'").select("seq"))
    assert spark.read.parquet(f"{tmp_path}/applied/dropped_no_usable_phone").count() == counts.dropped_no_usable_phone
    assert sorted(r.job for r in spark.read.json(history).collect()) == ["apply_review", "generate_review"]

    review.write_call_sheet(spark, folder, f"{tmp_path}/sheet")
    sheet = spark.read.parquet(f"{tmp_path}/sheet")
    assert sheet.dtypes == [(c, "string") for c in SLIM_COLUMNS] and len(sheet.columns) == 32
    assert_equal(sheet, review.export_call_sheet(spark, folder).drop("seq"))


def test_screened_call_list(spark, folder, tmp_path):
    tables = [read_table(spark, folder, t) for t in ("stitched_leads", "review_marks", "suppression_list")]
    review.write_screened_call_list(*tables, str(tmp_path))
    screened = review.screen_call_list(spark, folder)
    free, blocked = (spark.read.parquet(f"{tmp_path}/{p}") for p in ("call_list", "blocked"))
    assert free.columns == tables[0].columns
    assert_equal(free.select("seq"), screened.where("NOT blocked").select("seq"))
    assert_equal(blocked, screened.where("blocked"))


def test_loading_goes_on_after_a_broken_run(spark, tmp_path):
    # Made-up export rows of three files.
    schema = "seq long, source_file string, company_name string, canonical_entry_url string, given_url string"
    rows = [(i, f"{'abc'[i % 3]}.csv", "n/a" if i == 0 else f"Firm {i}", None, None) for i in range(9)]
    table, exports = str(tmp_path / "leads"), spark.createDataFrame(rows, schema)
    assert pitch.ingest_into(spark, exports.where("source_file = 'a.csv'"), table) == 1
    # A run that broke off after writing some rows, before listing its files as loaded.
    exports.where("seq = 1").write.parquet(f"{table}/rows/load=run-broken")
    assert pitch.ingest_into(spark, exports, table) == 2
    assert pitch.ingest_into(spark, exports, table) == 0
    stored = pitch.ingested_leads(spark, table)
    assert sorted(r.seq for r in stored.collect()) == list(range(9))
    assert stored.where(F.col("company_name").isNull()).count() == 1


def test_workbooks_appear_only_when_complete(spark, tmp_path):
    # Made-up rows; one of the groups cannot be written.
    rows = [("DE", 0, "ok")] * 20 + [("AT", 0, "bad")]
    table = spark.createDataFrame(rows, "country string, chunk int, name string")
    failing = F.when(F.col("name") == "bad", F.raise_error(F.lit("cannot be read"))).otherwise(F.col("name"))
    with pytest.raises(Exception, match="cannot be read"):
        write_workbooks(table.withColumn("name", failing), str(tmp_path), ["country"], "chunk", ["name"])
    assert not os.listdir(tmp_path)
    manifest = write_workbooks(table, str(tmp_path), ["country"], "chunk", ["name"])
    assert sorted(r.rows for r in manifest.collect()) == [1, 20]
    assert len(os.listdir(tmp_path)) == 3


def test_a_frequent_url_is_reduced_before_the_stateful_step():
    batch = pa.RecordBatch.from_pydict({"seq": [5, 3, 9, 1, 2], "canonical_entry_url": ["a", "a", None, "b", None]})
    (kept,) = _firsts_of_batch(iter([batch]))
    assert sorted(kept.column("seq").to_pylist()) == [1, 2, 3]
