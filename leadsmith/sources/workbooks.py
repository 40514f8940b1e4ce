"""Spreadsheet workbooks (``.xlsx``) as a bulk source and a partitioned sink.

A workbook is a zip archive of XML parts. Only what lead lists need is handled: the
first sheet's cell values on read, and one sheet of text cells on write - enough for
call sheets that open with phone numbers intact (stored as text, never as numbers).

* :func:`read_workbooks` scans a folder with the ``binaryFile`` source and decodes each
  workbook on the executors with ``mapInArrow``; a workbook is one record, so the work
  spreads over as many tasks as there are files, and memory per task is bounded by one
  sheet (at most 1,048,576 rows).
* :func:`write_workbooks` brings rows together by the chosen columns and a chunk number;
  each group becomes one workbook written by the task that holds it, row by row. They
  get their names when all are complete, and a manifest row per workbook comes back as a
  DataFrame. ``out_dir`` must be a folder every executor can write to: a shared mount, or
  the address of a remote one.
"""

from __future__ import annotations

import hashlib
import io
import json
import os
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, count, groupby
from typing import BinaryIO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_PKG_REL}"><Relationship Id="rId1" Type="{_REL}/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
    '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_PKG_REL}"><Relationship Id="rId1" Type="{_REL}/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>'
)

# Characters XML 1.0 does not allow; they are dropped from cell text.
_XML_ILLEGAL = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
# Largest number of rows on one sheet, header included.
SHEET_ROWS = 1_048_576


def column_letters(index: int) -> str:
    """0 -> ``A``, 25 -> ``Z``, 26 -> ``AA``."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def column_index(ref: str) -> int:
    """Column of a cell reference such as ``AB12`` (0-based)."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _sheet_rows(header: Sequence[str], rows: Iterable[Sequence[object]]) -> Iterator[str]:
    letters = [column_letters(c) for c in range(len(header))]
    for r, values in enumerate(chain([header], rows), start=1):
        if r > SHEET_ROWS:
            raise ValueError("more rows than fit on a sheet; cut the group into chunks")
        cells = (
            f'<c r="{letter}{r}" t="inlineStr"><is><t xml:space="preserve">{escape(_XML_ILLEGAL.sub("", str(v)))}</t></is></c>'
            for letter, v in zip(letters, values, strict=True) if v is not None)
        yield f'<row r="{r}">{"".join(cells)}</row>'


def pack_sheet(header: Sequence[str], rows: Iterable[Sequence[object]]) -> tuple[list[bytes], int]:
    """The XML of a sheet in compressed parts, and its full size.

    An archive has to know an entry's size before its first byte if it may exceed 2 GB, and a
    full sheet does. So the sheet is held until then, at a small part of its size.
    """
    start, end = f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_MAIN}"><sheetData>', "</sheetData></worksheet>"
    parts, size = [], 0
    for some in batched(chain([start], _sheet_rows(header, rows), [end]), 2000):
        data = "".join(some).encode()
        parts.append(zlib.compress(data))
        size += len(data)
    return parts, size


def write_workbook(out: BinaryIO, sheet: tuple[list[bytes], int]) -> None:
    """Write a workbook with one sheet, as :func:`pack_sheet` returns it."""
    parts, size = sheet
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", _WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        entry = zipfile.ZipInfo("xl/worksheets/sheet1.xml")
        entry.compress_type, entry.file_size = zipfile.ZIP_DEFLATED, size
        with z.open(entry, "w") as target:
            for part in parts:
                target.write(zlib.decompress(part))


def workbook_bytes(header: Sequence[str], rows: Iterable[Sequence[object]]) -> bytes:
    """A one-sheet workbook whose cells are all text; ``None`` leaves a cell empty."""
    out = io.BytesIO()
    write_workbook(out, pack_sheet(header, rows))
    return out.getvalue()


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{{{_MAIN}}}sheets/{{{_MAIN}}}sheet")
    rid = sheet.get(f"{{{_REL}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_MAIN}}}t")) for si in root.findall(f"{{{_MAIN}}}si")]


def first_sheet_rows(data: bytes) -> Iterator[list[str | None]]:
    """Cell values of the first sheet, row by row, as text (empty cells are ``None``)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = _shared_strings(z)
        with z.open(_first_sheet_path(z)) as sheet:
            cells: dict[int, str] = {}
            for event, el in ET.iterparse(sheet, events=("end",)):
                if el.tag == f"{{{_MAIN}}}c":
                    kind, ref = el.get("t"), el.get("r") or ""
                    if kind == "inlineStr":
                        value = "".join(t.text or "" for t in el.iter(f"{{{_MAIN}}}t"))
                    else:
                        v = el.find(f"{{{_MAIN}}}v")
                        value = None if v is None else v.text
                        if kind == "s" and value is not None:
                            value = shared[int(value)]
                        elif kind == "b" and value is not None:
                            value = "TRUE" if value == "1" else "FALSE"
                    if value is not None:
                        cells[column_index(ref) if ref else len(cells)] = value
                elif el.tag == f"{{{_MAIN}}}row":
                    width = max(cells) + 1 if cells else 0
                    yield [cells.get(i) for i in range(width)]
                    cells = {}
                    el.clear()


def workbook_records(files: DataFrame) -> DataFrame:
    """``file_id``, ``record_no`` and ``cells`` (by the header row) of each workbook's first sheet.

    ``files`` has ``file_id`` and ``content``. Each workbook is parsed by its own header.
    """
    kind = files.schema["file_id"].dataType.simpleString()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for file_id, content in zip(b.column(0), b.column(1), strict=True):
                rows = first_sheet_rows(content.as_py())
                header = [name if name is not None else f"column_{i}" for i, name in enumerate(next(rows, []))]
                cells = [list(zip(header, row + [None] * (len(header) - len(row)), strict=False)) for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(file_id, len(cells)), pa.array(range(1, len(cells) + 1), pa.int64()),
                     pa.array(cells, pa.map_(pa.string(), pa.string()))], ["file_id", "record_no", "cells"])

    return files.select("file_id", "content").mapInArrow(decoded, f"file_id {kind}, record_no bigint, cells map<string, string>")


def read_workbooks(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """``columns`` of the first sheet of every workbook in ``folder``, as text, with
    ``source_path`` and ``source_row``; a column that a workbook lacks is null."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xls[xm]").load(folder)
    records = workbook_records(files.select(F.col("path").alias("file_id"), "content"))
    return records.select(F.col("file_id").alias("source_path"), F.col("record_no").alias("source_row"),
                          *[F.try_element_at("cells", F.lit(c)).alias(c) for c in columns])


@dataclass
class WrittenBooks(WriterCommitMessage):
    """The workbooks of one task: where each lies, its final name, and its manifest row."""

    books: list[tuple[str, str, dict[str, object]]]


class WorkbookWriter(DataSourceArrowWriter):
    """Writes each group of rows to a workbook below a folder of this run.

    Only when all tasks have succeeded do the workbooks of the attempts that count move to their
    final names, and the manifest follows last. What failed or doubled attempts left goes with
    the run's folder.
    """

    def __init__(self, path: str, keys: list[str], columns: list[str], order: int, run: str) -> None:
        self.path, self.keys, self.columns, self.order, self.run = path, keys, columns, order, run

    def _place(self) -> tuple[FileSystem, str, str]:
        files, folder = FileSystem.from_uri(self.path)
        return files, folder, f"{folder}/_writing-{self.run}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenBooks:
        files, _, own = self._place()
        files.create_dir(own)
        rows = (r for b in iterator for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        books = []
        for key, group in groupby(rows, key=lambda r: r[:len(self.keys)]):
            n = count(1)  # counts the rows that the sheet takes
            sheet = pack_sheet(self.columns, (r[len(key) + self.order:] for r, _ in zip(group, n)))
            label = "_".join(re.sub(r"[^A-Za-z0-9]+", "-", str(k)) or "blank" for k in key)
            digest = hashlib.sha1(repr([str(k) for k in key]).encode()).hexdigest()[:8]
            name, place = f"sheet_{label}_{digest}.xlsx", f"{own}/{uuid.uuid4().hex}"
            with files.open_output_stream(place) as out:
                write_workbook(out, sheet)
            books.append((place, name, {**dict(zip(self.keys, key, strict=True)), "rows": next(n) - 1, "path": os.path.join(self.path, name)}))
        return WrittenBooks(books)

    def commit(self, messages: list[WrittenBooks | None]) -> None:
        files, folder, own = self._place()
        files.create_dir(own)
        rows = []
        for place, name, row in (book for m in messages if m for book in m.books):
            files.move(place, f"{folder}/{name}")
            rows.append(json.dumps(row, default=str) + "\n")
        with files.open_output_stream(f"{folder}/manifest-{self.run}.json") as out:
            out.write("".join(rows).encode())
        files.delete_dir(own)

    def abort(self, messages: list[WrittenBooks | None]) -> None:
        files, _, own = self._place()
        files.create_dir(own)  # no task may have come as far as making it
        files.delete_dir(own)


class WorkbookSink(DataSource):
    """``df.write.format("workbooks")``, as :func:`write_workbooks` uses it."""

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def writer(self, schema: T.StructType, overwrite: bool) -> WorkbookWriter:
        keys, order = json.loads(self.options["keys"]), int(self.options["order"])
        return WorkbookWriter(self.options["path"], keys, schema.names[len(keys) + order:], order, self.options["run"])


def write_workbooks(df: DataFrame, out_dir: str, by: list[str], chunk: str, columns: list[str]) -> DataFrame:
    """One workbook per ``(by, chunk)`` group with ``columns`` as text cells.

    Groups must hold fewer rows than a sheet allows; rows keep the order of ``seq`` when
    the table has it. Returns the manifest ``(by..., chunk, rows, path)``, which is stored beside
    the workbooks. A workbook appears under its name only when all of them are complete.
    """
    keys, run, spark = [*by, chunk], uuid.uuid4().hex, df.sparkSession
    order = ["seq"] if "seq" in df.columns else []
    body = df.select(*keys, *order, *[F.col(c).cast("string").alias(c) for c in columns])
    spark.dataSource.register(WorkbookSink)
    # Sorted, so that a task takes up one group after the other and row by row.
    body.repartition(*keys).sortWithinPartitions(*keys, *order).write.format("workbooks").mode("append").options(
        path=out_dir, keys=json.dumps(keys), order=len(order), run=run).save()
    schema = T.StructType([*[df.schema[k] for k in keys], T.StructField("rows", T.LongType()), T.StructField("path", T.StringType())])
    return spark.read.schema(schema).json(f"{out_dir}/manifest-{run}.json")
