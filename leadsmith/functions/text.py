"""Text helpers shared by every job: whitespace stripping, missing tokens, blanks and flags.

Spark's ``trim`` only removes ASCII spaces, while lead exports carry tabs, newlines and
no-break spaces around values. ``strip`` removes the same characters as Python's
``str.strip()`` so that values compare the way the people editing the lists expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() treats as whitespace: ASCII whitespace, the
# file/group/record/unit separators, NEL, no-break space, Ogham space mark, the
# U+2000..U+200A spaces, line and paragraph separators, narrow no-break space,
# medium mathematical space and the ideographic space.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex class for the same whitespace, for use inside Java patterns with (?U).
WS_CLASS = r"[\s\x1c-\x1f]"

# Cell texts that spreadsheet and CSV exports use for "no value"; they are read as null.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Review marks that count as "yes" after stripping and lower-casing.
TRUTHY_MARKS = ("1", "true", "yes", "y", "x", "keep", "k")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace like Python's ``str.strip()``; null stays null."""
    return F.btrim(col(c), F.lit(PY_WHITESPACE))


def null_missing(c: Column | str) -> Column:
    """Null a cell that is exactly one of the missing-value tokens (case-sensitive, untrimmed)."""
    c = col(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_blank(c: Column | str) -> Column:
    """True for null or a value that is empty after stripping; never null."""
    c = col(c)
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def empty_if_null(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(""))


def is_truthy(c: Column | str) -> Column:
    """A hand-typed review mark that means yes: 1, true, yes, y, x, keep or k, in any case."""
    return F.coalesce(F.lower(strip(c)).isin(*TRUTHY_MARKS), F.lit(False))


def text_protect(c: Column | str) -> Column:
    """Strip and prefix an apostrophe so spreadsheets keep the value as text.

    Blank values become ``""``, values already starting with an apostrophe are kept,
    null stays null.
    """
    return F.regexp_replace(strip(c), r"^(?=[^'])", "'")


def java_literal(text: str) -> str:
    """Quote a literal for a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def text_between(c: Column | str, start: str, end: str) -> Column:
    """Stripped text after the first ``start`` phrase up to the next ``end`` phrase after it.

    Case-sensitive, across line breaks; ``""`` when either phrase is missing or the value is null.
    Implemented with ``instr``/``locate`` so no regular expression scans long texts.
    """
    c = col(c)
    i = F.instr(c, start)
    body_start = i + F.lit(len(start))
    j = F.call_function("locate", F.lit(end), c, body_start)
    between = F.call_function("substr", c, body_start, j - body_start)
    return F.coalesce(F.when((i > 0) & (j > 0), strip(between)), F.lit(""))
