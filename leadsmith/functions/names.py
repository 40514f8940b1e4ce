"""Person-name splitting for call sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadsmith.functions.text import col, strip


def split_name(c: Column | str) -> Column:
    """``struct<first, last>`` of a contact name.

    With two or more non-empty comma parts the first is the last name and the rest,
    joined by spaces, the first name (``Muster, Erika``). Otherwise the first and last
    words; a single word has no last name. Missing gives two empty strings.
    """
    s = strip(F.coalesce(col(c), F.lit("")))
    parts = F.filter(F.transform(F.split(s, ","), strip), lambda p: p != "")
    words = F.filter(F.split(s, r"(?U)[\s\x1c-\x1f]+"), lambda w: w != "")
    by_comma = s.contains(",") & (F.size(parts) >= 2)
    first = (
        F.when(s == "", F.lit(""))
        .when(by_comma, F.array_join(F.slice(parts, F.lit(2), F.size(parts) - 1), " "))
        .otherwise(F.try_element_at(words, F.lit(1)))
    )
    last = (
        F.when(s == "", F.lit(""))
        .when(by_comma, F.try_element_at(parts, F.lit(1)))
        .when(F.size(words) == 1, F.lit(""))
        .otherwise(F.try_element_at(words, F.lit(-1)))
    )
    return F.struct(F.coalesce(first, F.lit("")).alias("first"), F.coalesce(last, F.lit("")).alias("last"))
