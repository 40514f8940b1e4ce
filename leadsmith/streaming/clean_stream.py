"""The recommended clean chain as a Structured Streaming job over arriving lead exports.

Rows arrive in ``seq`` order, possibly in many micro-batches. The job keeps the first
row per raw ``canonical_entry_url`` among rows whose found number is a DACH number, and
adds the pitch fields - the same rows as the batch ``clean_leads`` over the whole table.

Design:

* The DACH test and the pitch fields are stateless column expressions, evaluated before
  the shuffle, so only five narrow columns reach the stateful step.
* ``groupBy(url).applyInPandasWithState`` keeps one flag per URL in the state store. A
  URL that was already emitted emits nothing again; otherwise the lowest ``seq`` of the
  micro-batch is emitted and remembered. Because rows arrive in ``seq`` order, the first
  emission per URL is final and nothing is ever retracted. Null URLs form one group.
* Before the shuffle, each task keeps one row per URL of every Arrow batch. So a URL with a
  large share of all rows sends one row for each of some thousand to its state, not all.
* No watermark is used: ``exported_at`` says nothing about arrival order here, so late
  rows are never dropped.
* The file sink and the checkpoint give exactly-once output: a restart resumes from the
  last committed batch without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leadsmith.plans.filtering import flag_dach
from leadsmith.plans.pitch import extract_pitch_fields
from leadsmith.sources.tables import null_missing_tokens

OUTPUT_SCHEMA = (
    "seq long, found_number string, canonical_entry_url string, dynamic_pitch_text string, lead_count long"
)
STATE_SCHEMA = "emitted_seq long"


def _firsts_of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest-``seq`` row of each URL in a batch, where it lies."""
    for b in batches:
        ordered = b.sort_by("seq")
        urls = ordered.column("canonical_entry_url").dictionary_encode(null_encoding="encode")
        yield ordered.take(pa.array(np.unique(urls.indices.to_numpy(), return_index=True)[1]))


def _first_row(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the lowest-``seq`` row of a URL the first time the URL is seen."""
    best = None
    for chunk in batches:
        if state.exists or chunk.empty:
            continue
        row = chunk.loc[[chunk["seq"].idxmin()]]
        if best is None or int(row["seq"].iloc[0]) < int(best["seq"].iloc[0]):
            best = row
    if state.exists or best is None:
        return
    state.update((int(best["seq"].iloc[0]),))
    best = best.assign(lead_count=best["lead_count"].astype("Int64"))
    yield best[["seq", "found_number", "canonical_entry_url", "dynamic_pitch_text", "lead_count"]]


def clean_stream(raw: DataFrame) -> DataFrame:
    """The streaming plan: DACH filter, pitch fields, then the first row per URL."""
    leads = null_missing_tokens(raw)
    kept = flag_dach(leads).where("kept")
    narrow = extract_pitch_fields(kept).select(
        "seq", "found_number", "canonical_entry_url", "dynamic_pitch_text", "lead_count",
    )
    firsts = narrow.mapInArrow(_firsts_of_batch, narrow.schema)
    return firsts.groupBy("canonical_entry_url").applyInPandasWithState(
        _first_row, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout,
    )


def start_clean_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                       schema, available_now: bool = True, max_files_per_trigger: int | None = None
                       ) -> StreamingQuery:
    """Start the job over Parquet export files arriving in ``source_dir``.

    ``schema`` is the export schema (streaming file sources need it up front). With
    ``available_now`` the query processes everything present and stops; otherwise it
    keeps running. Output is appended to ``sink_dir`` as Parquet.

    With many distinct URLs, run the session with the RocksDB state store provider
    (``spark.sql.streaming.stateStore.providerClass``) so state lives on local disk
    rather than on the executor heap; the provider is fixed when a checkpoint is created.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = clean_stream(reader.parquet(source_dir))
    writer = (
        stream.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_clean_output(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The rows the job has committed so far."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(sink_dir).select(
        "seq", "found_number", "canonical_entry_url", "dynamic_pitch_text", "lead_count",
    ).withColumn("lead_count", F.col("lead_count").cast("bigint"))
