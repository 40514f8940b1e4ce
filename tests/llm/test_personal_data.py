"""Personal data in text against direct patterns, and the parsers that go beyond them."""

from __future__ import annotations

import random
import re

from leadsmith.llm import personal_data

# All addresses, numbers and logins here are made up for the test.
PIECES = ["0", "1", "12", "9", "255", "256", ".", ".", "@", "@", "a", "b-", "+", " ", "-", "(", "é", "İ", "%", "://", ":", "4111111111111111", "\n"]


def direct(text):
    """E-mail, IP, card and phone numbers by searching the whole text once for each."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part[-4000:]) <= 255 for part in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in reversed(m[0]) if c.isdigit()]
        check = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
        if 12 <= len(digits) <= 19 and check % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.findall("[0-9]", m[0])) <= 15]
    return sorted(found)


def test_anchors_find_what_whole_searches_find():
    draw = random.Random(1)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(1, 14))) for _ in range(20_000)]
    texts += ["1" * 5000 + ".1.1.1", "a" * 3000 + "@b.c", "@" * 5000, "+1" + " (" * 5000, "1.1.1.1" * 1000]
    for text in texts:
        assert [s for s in personal_data.find_personal_data(text) if s[1] < 4] == direct(text), text[:100]


def test_logins_and_accounts():
    for text, kind, value in (
        ("https://bob:hunter2@host/path", "login", "bob:hunter2"),
        ("pay to DE89 3704 0044 0532 0130 00, please", "iban", "DE89 3704 0044 0532 0130 00"),
        ("GB82WEST12345698765432", "iban", "GB82WEST12345698765432"),
        ("Account no. 12-345678 is closed", "account", "12-345678"),
        ("Reisepass-Nr: C01234567", "account", "C01234567"),
    ):
        found = [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.find_personal_data(text)]
        assert (kind, value) in found
    for text in ("DE88 3704 0044 0532 0130 00", "accounting 12345678", "an account for 3 years, 2019", "http://host:80/a@b", "DE89"):
        assert not {k for _, k, _ in personal_data.find_personal_data(text)} & {4, 5, 6}, text


def test_scan_and_mask_keep_every_row(documents, odd_rows):
    docs = documents([*odd_rows, (20, "é write to a.b@c.org or +49 30 1234567!")])
    found = personal_data.scan_personal_data(docs).collect()
    assert len(found) == len(odd_rows) + 1 and {r["doc_id"] for r in found if r["spans"]} == {20}
    assert [(s["kind"], s["start"], s["end"]) for r in found if r["doc_id"] == 20 for s in r["spans"]] == [("email", 11, 20), ("phone", 24, 38)]
    masked = personal_data.mask_personal_data(docs)
    assert masked.schema == docs.schema
    assert masked.where("doc_id = 20").first()["text"] == "é write to [email] or [phone]!"
    assert masked.where("doc_id <> 20 OR doc_id IS NULL").exceptAll(docs).count() == 0
    assert personal_data.scan_personal_data(docs.limit(0)).count() == 0
