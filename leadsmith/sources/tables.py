"""Reading the lead-preparation tables.

Every job reads its inputs through :func:`read_table`, which turns the missing-value
tokens of spreadsheet exports into nulls in one projection. Catalyst prunes the
projection to the columns a job uses, so the Parquet scan still reads only those.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from leadsmith.functions.text import MISSING_TOKENS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The missing-value tokens as a SQL ``IN`` list.
_TOKENS_SQL = ", ".join(_sql_literal(t) for t in MISSING_TOKENS)


def null_missing_tokens(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Null every string cell that is exactly a missing-value token, except in ``keep``.

    The projection is handed to Spark as SQL text in one call: building the same
    expressions column by column from Python costs thousands of round trips to the JVM
    for a wide table, for an identical plan.
    """
    exprs = []
    for f in df.schema.fields:
        name = "`" + f.name.replace("`", "``") + "`"
        if isinstance(f.dataType, StringType) and f.name not in keep:
            exprs.append(f"CASE WHEN {name} IN ({_TOKENS_SQL}) THEN NULL ELSE {name} END AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table exactly as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """A table with missing-value tokens read as null (columns in ``keep`` stay raw)."""
    return null_missing_tokens(read_raw(spark, data_dir, name), keep)


def require_columns(df: DataFrame, columns: list[str] | tuple[str, ...], what: str = "input") -> None:
    """Fail with the available columns when one of ``columns`` is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s) {missing}; available columns: {df.columns}")
