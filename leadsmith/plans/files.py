"""Jobs that load raw files: lead exports, vendor exports and workbooks of addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.sources.delimited import cell, lead_records, read_records
from leadsmith.sources.large_files import SPLIT_BYTES, read_large_file
from leadsmith.sources.tables import null_missing_tokens, read_raw
from leadsmith.sources.workbooks import workbook_records


def load_lead_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the lead exports, whatever their delimiters and headers."""
    return lead_records(read_raw(spark, data_dir, "lead_files"))


def large_export(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of one lead export that is too large for one task, with all its columns."""
    return null_missing_tokens(read_large_file(spark, path, split_bytes=split_bytes))


def write_large_export(spark: SparkSession, path: str, out_dir: str) -> None:
    """Write such an export as a lead table; ``seq`` is the number of the record."""
    large_export(spark, path).withColumnRenamed("record_no", "seq").write.mode("errorifexists").parquet(out_dir)


def read_ragged_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the vendor exports, with the name that its file's header gives it."""
    records = read_records(read_raw(spark, data_dir, "vendor_files"), literal_quotes=True)
    return records.select("file_id", "record_no", F.explode("cells").alias("column_name", "value"))


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address rows on the first sheet of every workbook, all cells as text."""
    records = workbook_records(read_raw(spark, data_dir, "workbook_files"))
    return records.select("file_id", "record_no", *[cell(c).alias(c) for c in ("company_name", "url", "number", "employees")])
