"""Building blocks of the DuckDB statements that restate each job's result.

Several jobs carry a ``*_SQL`` constant: a plain SQL statement over the same tables
(registered as views under their table names) that computes the job's documented result
without Spark. The test suite runs both and compares them, so the Spark plan and the
statement check each other. These helpers only spell out the shared rules once: missing
tokens, Python-style stripping and the phone normal forms.
"""

from __future__ import annotations

from leadsmith.functions.pitch import END_PHRASE, START_PHRASE

# Cell texts that count as missing, as in ``leadsmith.functions.text.MISSING_TOKENS``.
MISSING = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)

# Python's whitespace as the inside of an RE2 character class, and as the class.
WS_CHARS = r"\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
WS = f"[{WS_CHARS}]"

# A float literal with an exponent sign, and one with any exponent.
SCI = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-][0-9]+$"
ANY_EXP = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"


def nulled(c: str) -> str:
    """``c`` with missing tokens as NULL."""
    return f"CASE WHEN {c} IN {MISSING} THEN NULL ELSE {c} END"


def select_nulled(table: str, keep: list[str], text: list[str]) -> str:
    """``SELECT`` of ``table`` with ``keep`` as stored and ``text`` columns nulled."""
    cols = [*keep, *[f"{nulled(c)} AS {c}" for c in text]]
    return f"SELECT {', '.join(cols)} FROM {table}"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x: str) -> str:
    """True for NULL or text that is empty after stripping."""
    return f"coalesce({strip(x)} = '', true)"


def float_to_int_text(x: str, pattern: str = SCI) -> str:
    """Truncated integer text of a float literal matching ``pattern``; else ``x``."""
    return (
        f"CASE WHEN regexp_matches({x}, '{pattern}') AND abs(TRY_CAST({x} AS DOUBLE)) < 9.2e18 "
        f"THEN CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS BIGINT)::VARCHAR ELSE {x} END"
    )


def phone_digits_plus(x: str) -> str:
    """Pre-cleaned phone text: strip, one apostrophe, strip, exponent repair, no ``.0``,
    only digits and ``+``, then ``00`` -> ``+`` and ``0`` -> ``+49``."""
    s = strip(f"regexp_replace({strip(x)}, '^''', '')")
    s = f"regexp_replace({float_to_int_text(s)}, '\\.0$', '')"
    s = f"regexp_replace({s}, '[^0-9+]', '', 'g')"
    return f"regexp_replace(regexp_replace({s}, '^00', '+'), '^0', '+49')"


def dach(x: str) -> str:
    return f"coalesce({x} LIKE '+49%' OR {x} LIKE '+41%' OR {x} LIKE '+43%', false)"


def protect(x: str) -> str:
    """Strip, then prefix an apostrophe unless blank or already prefixed; NULL stays NULL."""
    s = strip(x)
    return f"CASE WHEN {s} = '' OR {s} LIKE '''%' THEN {s} ELSE '''' || {s} END"


def url_norm(x: str) -> str:
    s = f"lower({strip(f'coalesce({x}, {chr(39)}{chr(39)})')})"
    return f"regexp_replace(regexp_replace(regexp_replace({s}, '^https?://', ''), '^www\\.', ''), '/+$', '')"


def dedupe_key(name: str, url: str, given: str) -> str:
    chosen = f"CASE WHEN {blank(url)} THEN coalesce({given}, '') ELSE {url} END"
    return f"lower({strip(f'coalesce({name}, {chr(39)}{chr(39)})')}) || '||' || {url_norm(chosen)}"


_START, _END = START_PHRASE, END_PHRASE


def pitch_fields(pitch: str) -> tuple[str, str]:
    """DuckDB expressions for the dynamic pitch text and the integer lead count."""
    i = f"strpos({pitch}, '{_START}')"
    rest = f"substr({pitch}, {i} + {len(_START)})"
    j = f"strpos({rest}, '{_END}')"
    text = f"CASE WHEN {pitch} IS NOT NULL AND {i} > 0 AND {j} > 0 THEN {strip(f'substr({rest}, 1, {j} - 1)')} ELSE '' END"
    digits = f"regexp_extract({pitch}, '(?i)([0-9]+){WS}+Leads', 1)"
    count = f"CASE WHEN {digits} <> '' THEN TRY_CAST({digits} AS BIGINT) END"
    return text, count


