"""Writing intermediate tables where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from leadsmith.session import shared_dir


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    The result has no lineage: a lost executor costs one re-read, not a recomputation,
    and branches of a plan that use the table more than once compute it once. The folder
    is the one that ``spark.checkpoint.dir`` names; its tables go when that folder is
    cleared after the job.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
