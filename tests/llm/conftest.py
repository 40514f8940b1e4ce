"""Small document tables with the odd rows that every operator must take."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, shard string, bits string"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows.

    Its further columns carry names that operators might use for their own.
    """
    def made(rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "a", None, "x", "y", "z") for r in rows]
        return spark.createDataFrame(full, COLUMNS)

    return made


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty and blank texts, a repeated row, ties, a null id and a very long text."""
    long = " ".join(f"word{i % 977} Straße{i % 31}" for i in range(60_000))
    return [(1, None), (2, ""), (3, " \t\n"), (4, "The same text here"), (5, "the SAME text here"), (5, "the SAME text here"),
            (6, "É é"), (7, "é É"), (None, "no id at all"), (8, long), (9, "a"), (10, "a\u00a0b  c\r\n\r\n d's 12345 ☃☃ 中文")]
