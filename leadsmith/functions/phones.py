"""Phone number normalisers as Spark column expressions.

Lead lists spell the same number many ways: ``+49 30 ...``, ``030 / 555-...``, ``0043 ...``,
a trailing ``.0`` or scientific notation left by spreadsheets, a leading apostrophe that
keeps a cell as text, extensions and two numbers in one cell. Each job needs a slightly
different normal form, so there are four normalisers here:

* :func:`phone_strict` - the DACH filter's form, null when too short;
* :func:`phone_lenient` - the number-selection form, ``""`` when missing;
* :func:`phone_conservative` - the one-column formatter that leaves unknown text alone;
* :func:`extract_phones` - the vendor-list extractor that finds every number in a cell.

All of them are built from ``regexp_replace``/``when`` so they run inside whole-stage
codegen and each mentions its input only a few times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadsmith.functions.text import col, strip

# Calling-code prefixes of Germany, Switzerland and Austria.
DACH_PREFIXES = ("+49", "+41", "+43")
# Country code assumed for national numbers with a single leading zero.
HOME_CODE = "49"

# A float literal that uses an exponent with an explicit sign, e.g. 4.93055501E+10.
_SCI_FLOAT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-][0-9]+$"
# Any float literal with an exponent, e.g. 4.9e10 or 4.9E+10.
_ANY_EXP_FLOAT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"


def _float_to_integer_text(s: Column) -> Column:
    """The truncated integer of a float literal as plain digits; null if it is beyond any double."""
    number = s.try_cast("double")  # beyond 64 bits a double has no fraction left to truncate
    digits = F.regexp_extract_all(F.format_string("%.0f", number), F.lit("^-?[0-9]+$"), F.lit(0))
    return F.coalesce(number.try_cast("bigint").cast("string"), F.try_element_at(digits, F.lit(1)))


def repair_scientific(s: Column | str, any_exponent: bool = False) -> Column:
    """Undo spreadsheet damage: ``4.93055501E+10`` becomes ``49305550100``.

    By default only text with ``E+``/``E-`` is repaired; ``any_exponent`` also accepts
    ``e10`` without a sign. Text that does not parse, or is beyond the largest double,
    is returned unchanged.
    """
    s = col(s)
    pattern = _ANY_EXP_FLOAT if any_exponent else _SCI_FLOAT
    return F.when(s.rlike(pattern), F.coalesce(_float_to_integer_text(s), s)).otherwise(s)


def _digits_and_plus(s: Column) -> Column:
    return F.regexp_replace(s, r"(?U)[^\d+]", "")


def _international_prefix(s: Column) -> Column:
    """``00`` becomes ``+``; otherwise a single leading ``0`` becomes ``+49``."""
    return F.regexp_replace(F.regexp_replace(s, "^00", "+"), "^0", "+" + HOME_CODE)


def _pre_clean(c: Column | str) -> Column:
    """Strip, drop one leading apostrophe, repair scientific notation, drop a trailing ``.0``."""
    s = strip(F.regexp_replace(strip(col(c)), "^'", ""))
    s = repair_scientific(s)
    return F.regexp_replace(s, r"\.0\z", "")


def phone_strict(c: Column | str) -> Column:
    """Normal form used by the DACH filter; null when missing or under 9 characters.

    Keeps digits and every ``+``; ``00`` becomes ``+``, a leading ``0`` becomes ``+49``,
    and a ``+`` is added when missing.
    """
    s = _international_prefix(_digits_and_plus(_pre_clean(c)))
    s = F.regexp_replace(s, r"^(?!\+)", "+")
    return F.when(F.length(s) >= 9, s)


def phone_lenient(c: Column | str) -> Column:
    """Normal form used for number selection; ``""`` when missing, no length check.

    Like :func:`phone_strict`, but ``+`` is only added to an all-digit result.
    """
    s = _international_prefix(_digits_and_plus(_pre_clean(F.coalesce(col(c), F.lit("")))))
    return F.regexp_replace(s, r"(?U)^(\d+)$", "+$1")


def in_countries(c: Column | str, prefixes: tuple[str, ...] = DACH_PREFIXES) -> Column:
    """True when the normalised number starts with one of the prefixes; missing is false."""
    c = col(c)
    test = F.lit(False)
    for p in prefixes:
        test = test | c.startswith(p)
    return F.coalesce(test, F.lit(False))


def is_fax(type_label: Column | str) -> Column:
    """True when a number's type label mentions fax in any case; missing is false."""
    return F.coalesce(F.lower(col(type_label)).contains("fax"), F.lit(False))


def phone_conservative(c: Column | str) -> Column:
    """Reformat one phone column to ``+`` form, leaving unrecognised text as it was.

    After dropping a trailing ``.0`` only whitespace, ``-``, ``/`` and parentheses are
    removed. Then: ``00`` -> ``+``; ``+...`` kept; digits starting 49, 43 or 41 get ``+``;
    a leading ``0`` becomes ``+49``; 11 or more digits get ``+``; otherwise the original
    value. Null stays null.
    """
    raw = col(c)
    s = F.regexp_replace(F.regexp_replace(strip(raw), r"\.0\z", ""), r"(?U)[\s\x1c-\x1f\-/()]+", "")
    return (
        F.when(s.startswith("00"), F.concat(F.lit("+"), F.substring(s, 3, 1 << 30)))
        .when(s.startswith("+"), s)
        .when(s.rlike(r"(?U)^(49|43|41)\d+$"), F.concat(F.lit("+"), s))
        .when(s.startswith("0"), F.concat(F.lit("+" + HOME_CODE), F.substring(s, 2, 1 << 30)))
        .when(s.rlike(r"(?U)^\d{11,}$"), F.concat(F.lit("+"), s))
        .otherwise(raw)
    )


def phone_join_key(c: Column | str) -> Column:
    """Key for matching contacts on phone: null as ``""``, stripped, all apostrophes removed."""
    return F.replace(strip(F.coalesce(col(c), F.lit(""))), F.lit("'"), F.lit(""))


def phone_as_integer(c: Column | str) -> Column:
    """A number's integer in plain digits, or ``""`` when it is not an integral number.

    Accepts a sign, a decimal point and an exponent (``4.93E+10``, ``31107466742.0``);
    the result has no ``+``, no leading zeros and no ``.0``.
    """
    s = strip(col(c))
    # Worked out on the digits, so that neither long numbers nor small fractions are rounded.
    shape = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]{1,3}))?$"
    sign, whole, fraction, exponent = (F.regexp_extract(s, shape, n) for n in range(1, 5))
    digits = F.concat(whole, fraction)
    point = F.length(whole) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    before = F.substring(F.rpad(digits, F.greatest(point, F.lit(0)), F.lit("0")), F.lit(1), F.greatest(point, F.lit(0)))
    after = F.substring(digits, F.greatest(point, F.lit(0)) + 1, F.length(digits))
    plain = F.regexp_replace(before, "^0+", "")
    signed = F.when(plain == "", F.lit("0")).otherwise(F.concat(F.when(sign == "-", "-").otherwise(""), plain))
    return F.coalesce(F.when(s.rlike(shape) & (digits != "") & after.rlike("^0*$"), signed), F.lit(""))


# Extension markers removed before scanning a cell for numbers.
_EXTENSION = r"(?iU)\b(ext|extension|durchwahl|dw)\b[:.\s\x1c-\x1f-]*\d+\b"
_X_EXTENSION = r"(?iU)\bx[\s\x1c-\x1f]*\d+\b"
# A run of 8 or more digits and separators that starts and ends on a digit, optionally after '+'.
_PHONE_RUN = r"(?U)\+?\d[\d\s\x1c-\x1f\-()/.,]{6,}\d"


def extract_phones(c: Column | str) -> Column:
    """Every phone number in a vendor cell, as distinct digit strings of 9 or more digits.

    The cell loses a trailing ``.0`` (or, if it contains an ``e``, is parsed as a float),
    then extensions are removed and runs of digits and separators are found; without a
    run the whole cell is one candidate. Each candidate keeps digits and ``+``, turns
    ``00`` into ``+`` and a leading ``0`` into ``+49``, then loses the ``+``.
    ``+49 (0) 30 5550100`` gives ``490305550100``.
    """
    raw = strip(col(c))
    cell = (
        F.when(raw.endswith(".0"), F.call_function("substr", raw, F.lit(1), F.length(raw) - 2))
        .when(F.lower(raw).contains("e"), repair_scientific(raw, any_exponent=True))
        .otherwise(raw)
    )
    scan = F.regexp_replace(F.regexp_replace(cell, _EXTENSION, " "), _X_EXTENSION, " ")
    runs = F.regexp_extract_all(scan, F.lit(_PHONE_RUN), 0)
    candidates = F.when(F.size(runs) > 0, runs).otherwise(F.array(scan))

    def normalise(x: Column) -> Column:
        x = strip(x)
        x = F.regexp_replace(x, r"\.0\z", "")
        x = _international_prefix(_digits_and_plus(x))
        return F.regexp_replace(x, r"(?U)\D", "")

    digits = F.transform(candidates, normalise)
    found = F.array_distinct(F.filter(digits, lambda d: F.length(d) >= 9))
    return F.coalesce(found, F.array().cast("array<string>"))
