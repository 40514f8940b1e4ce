"""Lead exports written as JSON Lines, where list cells are real arrays.

The rest of the library reads list cells as text (JSON inside a string cell, as CSV
exports carry them). This reader turns every array, object or map value back into its
JSON text, parses ``exported_at`` as a timestamp, and nulls the missing-value tokens,
so a JSON Lines export feeds the same jobs as a CSV export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from leadsmith.sources.tables import null_missing_tokens


def as_lead_table(df: DataFrame) -> DataFrame:
    """Complex values as JSON text, ``exported_at`` as a timestamp, tokens as null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            c = F.to_json(c)
        elif f.name == "exported_at":
            c = F.to_timestamp(c)
        cols.append(c.alias(f.name))
    return null_missing_tokens(df.select(*cols))


def read_jsonl_leads(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON Lines lead exports (one object per line) as the lead table."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema:
        reader = reader.schema(schema)
    return as_lead_table(reader.json(path))
