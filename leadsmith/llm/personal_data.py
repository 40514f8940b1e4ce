"""Finding personal data in text by expanding anchors.

Addresses and numbers of people are rare, and each holds a sign to look for: an e-mail address
has its at-sign, a login in a web address follows the scheme, an account number its digits or a
word such as "account". One Aho-Corasick pass over a text finds all of these anchors. Around
each, a small parser finds where the value begins and ends and checks it: the parts of an IP
address, the check digits of cards and international account numbers. Text without anchors is
read once and never parsed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm.spans import Span, counted, listed, scan_texts
from leadsmith.sources.tables import read_raw

KINDS = ("email", "ip", "card", "phone", "login", "iban", "account")
BASE_KINDS = KINDS[:4]
EMAIL, IP, CARD, PHONE, LOGIN, IBAN, ACCOUNT = range(len(KINDS))

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP_ADDRESS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
DIGITS = re.compile(r"[0-9]++")
CARD_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_NUMBER = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
USER_INFO = re.compile(r"://([^\s/?#@:]++:[^\s/?#@]++)@")
# After the word: perhaps "number", then at least six digits.
ACCOUNT_NUMBER = re.compile(
    r"s?+(?![^\W\d_])[\s_-]*+(?:number|nummer|num|no|nr|id|n°|nº)?+[\s.:#=]*+([A-Z]{0,3}+[0-9](?:[\x20/-]?[0-9]){5,}+)", re.IGNORECASE)
ACCOUNT_WORDS = ("account", "konto", "kontonummer", "cuenta", "compte", "passport", "reisepass", "pasaporte", "passeport", "ssn")
# Length of an international bank account number by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "CH": 21, "CR": 22,
    "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22,
    "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30,
    "KZ": 20, "LB": 28, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31,
    "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SE": 24,
    "SI": 19, "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29, "VG": 24, "XK": 20,
}


@cache
def anchors() -> ahocorasick.Automaton:
    """Finds every anchor; its value is the first character, or "a" for a word before an account."""
    found = ahocorasick.Automaton()
    for sign in ("@", "+", "://", *string.digits):
        found.add_word(sign, (len(sign), "0" if sign.isdigit() else sign[0]))
    for word in ACCOUNT_WORDS:
        found.add_word(word, (len(word), "a"))
    found.make_automaton()
    return found


def start_of_run(text: str, end: int, least: int, signs: str) -> int:
    """Where the run of ``signs`` that ends before ``end`` starts, not before ``least``."""
    width = 64
    while True:
        start = max(least, end - width)
        rest = len(text[start:end].rstrip(signs))
        if rest or start == least:
            return start + rest
        width *= 4


def luhn(number: str) -> bool:
    """Whether the check digit of a card number fits."""
    digits = [int(c) for c in reversed(number)]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def iban_end(text: str, start: int) -> int:
    """The end of the valid account number that starts here, perhaps in groups; 0 if there is none."""
    at, value, length = start, "", IBAN_LENGTHS.get(text[start:start + 2], 0)
    while len(value) < length and at < len(text):
        if text[at] in string.ascii_uppercase + string.digits:
            value += text[at]
        elif text[at] != " " or text[at - 1] == " ":
            return 0
        at += 1
    if not length or len(value) < length or not value[2:4].isdecimal() or text[at:at + 1].isalnum():
        return 0
    return at if int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1 else 0


def find_personal_data(text: str) -> list[Span]:
    """Spans as (start, number of the kind in ``KINDS``, end), in order.

    Spans of one kind never overlap. A value that fails its check is skipped as a whole.
    """
    found: list[Span] = []
    done = [0] * len(KINDS)  # where the last candidate of each kind ended

    def read(kind: int, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            found.append((start, kind, end))

    low = text.replace("İ", "i").lower()  # the one letter that grows when lower-cased
    for last, (length, anchor) in anchors().iter(low):
        at = last - length + 1
        if anchor == "0":
            if at >= done[CARD]:
                if m := CARD_NUMBER.match(text, at):
                    number = m[0].replace(" ", "").replace("-", "")
                    read(CARD, at, m.end(), 12 <= len(number) <= 19 and luhn(number))
            if at >= done[IP]:
                if m := IP_ADDRESS.match(text, at):
                    read(IP, at, m.end(), all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in m.groups()))
                else:
                    done[IP] = DIGITS.match(text, at).end()
            if at - 2 >= done[IBAN] and text[at - 2:at] in IBAN_LENGTHS and not text[at - 3:at - 2].isalnum() and (end := iban_end(text, at - 2)):
                read(IBAN, at - 2, end)
        elif anchor == "@":
            start = start_of_run(text, at, done[EMAIL], LOCAL_PART)
            if start < at and (m := DOMAIN.match(text, at)):
                read(EMAIL, start, m.end())
        elif anchor == "+":
            if m := PHONE_NUMBER.match(text, at):
                read(PHONE, at, m.end(), 9 <= sum(map(m[0].count, string.digits)) <= 15)
        elif anchor == ":":
            if m := USER_INFO.match(text, at):
                read(LOGIN, m.start(1), m.end(1))
        elif at >= done[ACCOUNT] and not text[at - 1:at].isalpha() and (m := ACCOUNT_NUMBER.match(text, last + 1)):
            read(ACCOUNT, m.start(1), m.end(1))
    return sorted(found)


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (an array of kind, start and end, by start) for every row.

    Positions count code points and ends are exclusive. Empty and null texts have no spans; see
    :func:`leadsmith.llm.spans.scan_texts` for other odd rows.
    """
    return scan_texts(docs, find_personal_data, KINDS)


def masked(text: str) -> str:
    """``text`` with the name of its kind, as in ``[email]``, for everything found."""
    parts, at = [], 0
    for start, kind, end in find_personal_data(text):
        if start >= at:  # of overlapping spans, the first gives the name
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by the names of their kinds.

    All rows and other columns stay as they are, and so do null texts.
    """
    place = docs.columns.index("text")

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pa.array([t.as_py() and masked(t.as_py()) for t in b.column(place)], pa.string())
            yield b.set_column(place, "text", texts)

    return docs.mapInArrow(replaced, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of ``folder``: counts by kind, all spans, and a digest of
    e-mail and IP addresses, card and phone numbers."""
    found = scan_personal_data(read_raw(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [counted(kind) for kind in KINDS]
    return found.select("doc_id", *counts[:4], F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"), *counts[4:])
