"""Jobs that bring sales reports and reference partners together with the leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.functions.text import is_blank
from leadsmith.functions.urls import normalize_url
from leadsmith.operators.similarity import shortlist
from leadsmith.operators.stitch import stitch_reports
from leadsmith.sources.tables import read_table

SALES_FIELDS = ["sales_pitch", "matched_golden_partner", "match_reasoning"]


def _stitched(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    leads = read_table(spark, data_dir, "stitched_leads").select("seq", "canonical_entry_url", "given_url")
    own_url: Column = F.when(is_blank("canonical_entry_url"), F.col("given_url")).otherwise(F.col("canonical_entry_url"))
    reports = read_table(spark, data_dir, "sales_reports")
    return stitch_reports(leads, normalize_url(own_url), reports, normalize_url("url"), "row_no", SALES_FIELDS)


def stitch_sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead with the sales fields of the last report row for its URL."""
    return _stitched(spark, data_dir)[0].select("seq", *SALES_FIELDS, F.col("_matched").alias("has_report"))


def sales_report_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many leads and report rows found no counterpart."""
    return _stitched(spark, data_dir)[1]


def without_pitch(leads: DataFrame, reports: DataFrame) -> DataFrame:
    """Leads for which no report row, of whatever run, has a pitch, with ``has_report``."""
    reported = reports.select(normalize_url("url").alias("_reported"), (~is_blank("sales_pitch")).alias("_pitch")).where(
        ~is_blank("_reported")).groupBy("_reported").agg(F.bool_or("_pitch").alias("_pitch"))
    own_url = F.when(is_blank("canonical_entry_url"), F.col("given_url")).otherwise(F.col("canonical_entry_url"))
    joined = leads.withColumn("_url", normalize_url(own_url)).join(reported, F.col("_url").eqNullSafe(F.col("_reported")), "left")
    return joined.where("_pitch IS NOT TRUE").withColumn("has_report", F.col("_reported").isNotNull()).drop("_url", "_reported", "_pitch")


def resume_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leads that the next pitch run has to take, after an earlier one broke off."""
    return without_pitch(read_table(spark, data_dir, "stitched_leads"), read_table(spark, data_dir, "sales_reports")).select("seq", "has_report")


def write_remaining_leads(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write these leads with all their columns, as input for that run."""
    left = without_pitch(read_table(spark, data_dir, "stitched_leads"), read_table(spark, data_dir, "sales_reports"))
    left.drop("has_report").write.mode("errorifexists").parquet(out_dir)


def shortlist_golden_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reference partners whose descriptions are most like each lead's own text."""
    leads, partners = read_table(spark, data_dir, "stitched_leads"), read_table(spark, data_dir, "partners")
    text = F.concat_ws(" ", "short_german_description", "description", "industry")
    return shortlist(leads, "seq", text, partners, "partner_name", F.concat_ws(" ", "industry", "description"), k=10)
