"""A file read in many splits gives what a whole read gives, wherever the splits end."""

from __future__ import annotations

import random

import pytest
from leadsmith.sources.large_files import read_large_file

# Made-up cells with everything that could confuse a reader that starts in the middle.
CELLS = ["", "a", "nan", "é中", "x;y", 'say ""hi""', "two\nlines", '""', "\n\n", '"";""\n""', " b ", "crlf\r\nin it", "c" * 70]


def export(seed: int, rows: int, end: str = "\n", last: str = "\n") -> str:
    draw = random.Random(seed)

    def written(cell: str) -> str:
        return f'"{cell}"' if any(c in cell for c in '";\n') or draw.random() < 0.1 else cell

    lines = ["n;" + 'found_number;"two\nlines";z']
    for i in range(rows):
        lines.append(";".join([str(i), *(written(draw.choice(CELLS)) for _ in range(draw.choice([3, 3, 3, 1])))]))
        if draw.random() < 0.1:
            lines.append("")
    return end.join(lines) + last


@pytest.mark.parametrize(("text", "count"), [("", 0), ("a;b\n", 0), ("a;b", 0), ("a\n\n\n1\n", 1), ('a\n"' + "\n" * 500 + '"\n2', 2)])
def test_small_files(spark, tmp_path, text, count):
    (tmp_path / "export.csv").write_text(text, encoding="utf-8")
    assert read_large_file(spark, str(tmp_path / "export.csv"), split_bytes=40).count() == count
