"""Decoders for landed file contents, run inside Spark tasks.

Landed files arrive as bytes in a table, one file version per row, so a
file is decoded where its row lives.  These helpers turn one file's bytes
into ``(header, rows)``; the Spark side (``factloom.sources.files``) runs
them per partition through ``mapInPandas`` and does everything else.
"""

from __future__ import annotations

import csv
import io
import math
import posixpath
import re
import sys
import zipfile
from collections import Counter
from decimal import Decimal
from xml.etree import ElementTree

# Characters with the Unicode White_Space property, plus U+FEFF.
_WHITE_SPACE = "".join(
    chr(c) for c in (
        0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
        *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF,
    )
)

# Encoding names accepted in specs and the codec each one means.
ENCODINGS = {"utf8": "utf-8", "utf-8": "utf-8", "latin1": "latin-1"}


class FileDecodeError(ValueError):
    """A file that cannot be turned into rows."""


def strip_ws(text: str) -> str:
    return text.strip(_WHITE_SPACE)


def decode_text(data: bytes, encoding: str | None) -> str:
    codec = ENCODINGS.get((encoding or "utf8").strip().lower())
    if codec is None:
        raise FileDecodeError(f"unsupported encoding {encoding!r}")
    text = data.decode(codec, errors="replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    return text


def split_records(data: bytes, delimiter: str | None, encoding: str | None) -> list[list[str]]:
    """All records of delimited text, the header included.

    Records end at LF or CRLF; ``"`` quotes cells and ``""`` is a quote
    inside; quoted cells may hold delimiters and line breaks.  Empty lines
    are skipped and every cell is trimmed.
    """
    delim = "," if delimiter is None or delimiter == "" else delimiter
    if len(delim) != 1:
        raise FileDecodeError(f"unsupported delimiter {delimiter!r}")
    text = decode_text(data, encoding)
    # a carriage return alone ends no record, so it is held back from the reader
    held = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    text = re.sub(r"\r(?!\n)", held, text)
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=delim,
                        quotechar='"', doublequote=True, strict=False)
    records = []
    try:
        for record in reader:
            if not record:
                continue
            records.append([strip_ws(cell.replace(held, "\r")) for cell in record])
    except csv.Error as exc:
        raise FileDecodeError(f"malformed delimited text: {exc}") from exc
    return records


def parse_uneven(data: bytes, delimiter: str | None = ",", has_header: bool | None = True,
                 encoding: str | None = "utf8") -> tuple[list[str], list[list[str]]]:
    """Header and data records of a text whose records differ in cell count.

    Without a header, columns are numbered up to the most frequent cell count
    (the greater one of a tie).  Text that ``parse_delimited`` accepts gives
    no records.
    """
    records = split_records(data, delimiter, encoding)
    widths = Counter(map(len, records))
    if len(widths) < 2:
        return [], []
    if has_header is None or has_header:
        return records[0], records[1:]
    return [str(i) for i in range(max(widths, key=lambda n: (widths[n], n)))], records


def parse_delimited(data: bytes, delimiter: str | None = ",",
                    has_header: bool | None = True,
                    encoding: str | None = "utf8") -> tuple[list[str], list[list[str]]]:
    """Split delimited text into a header and data records.

    A record whose cell count differs from the header's makes the whole file
    unreadable.
    """
    records = split_records(data, delimiter, encoding)
    if not records:
        return [], []
    if has_header is None or has_header:
        header, body = records[0], records[1:]
    else:
        header, body = [str(i) for i in range(len(records[0]))], records
    width = len(header)
    for number, record in enumerate(body, start=1):
        if len(record) != width:
            raise FileDecodeError(
                f"record {number} has {len(record)} cells, header has {width}"
            )
    return header, body


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def shortest_number(text: str) -> str:
    """A stored spreadsheet number as a JavaScript runtime prints it.

    Shortest round-trip digits; plain notation from 1e-6 up to 1e21,
    exponent notation outside; ``0`` stays ``0``.
    """
    value = float(text)
    if math.isnan(value):
        return "NaN"
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0:
        return "0"
    shortest = Decimal(repr(value))
    if 1e-6 <= abs(value) < 1e21:
        plain = format(shortest, "f")
        return plain.rstrip("0").rstrip(".") if "." in plain else plain
    sign, digits, exponent = shortest.normalize().as_tuple()
    head = str(digits[0])
    tail = "".join(str(d) for d in digits[1:])
    power = exponent + len(digits) - 1
    mantissa = head + ("." + tail if tail else "")
    return f"{'-' if sign else ''}{mantissa}e{'+' if power > 0 else '-'}{abs(power)}"


def _text_of(node) -> str:
    """The text of a string and its formatted runs, without phonetic readings."""
    return "".join(t.text or "" for t in [*node.findall("m:t", _NS), *node.findall("m:r/m:t", _NS)])


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheets = workbook.find("m:sheets", _NS)
    if sheets is None or len(sheets) == 0:
        raise FileDecodeError("workbook has no sheets")
    rel_id = sheets[0].get(f"{{{_REL_NS}}}id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{_PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise FileDecodeError("first sheet not found")


def parse_workbook(data: bytes) -> tuple[list[str], list[list[str]]]:
    """First sheet of an ``.xlsx`` workbook: row 1 as header, blank rows dropped.

    Strings are kept as stored, numbers are written in shortest decimal
    form and missing cells (including those of short rows) become ``""``.
    Cells beyond the header's columns are ignored.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
    except zipfile.BadZipFile as exc:
        raise FileDecodeError(f"not a workbook: {exc}") from exc
    with archive:
        try:
            shared = []
            if "xl/sharedStrings.xml" in archive.namelist():
                root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
                shared = [_text_of(si) for si in root.findall("m:si", _NS)]
            sheet = ElementTree.fromstring(archive.read(_first_sheet_path(archive)))
        except (KeyError, ElementTree.ParseError) as exc:
            raise FileDecodeError(f"unreadable workbook: {exc}") from exc
    rows: list[dict[int, str]] = []
    data_node = sheet.find("m:sheetData", _NS)
    for row in (data_node if data_node is not None else []):
        values: dict[int, str] = {}
        for position, cell in enumerate(row.findall("m:c", _NS)):
            ref = cell.get("r")
            match = _CELL_REF.match(ref or "")
            col = _column_index(match.group(1)) if match else position
            kind = cell.get("t", "n")
            v = cell.find("m:v", _NS)
            raw = v.text if v is not None and v.text is not None else None
            if kind == "s":
                text = shared[int(raw)] if raw is not None else ""
            elif kind == "inlineStr":
                node = cell.find("m:is", _NS)
                text = _text_of(node) if node is not None else ""
            elif kind == "b":
                text = "" if raw is None else ("true" if raw.strip() == "1" else "false")
            elif kind == "n":
                text = "" if raw is None else shortest_number(raw)
            else:
                text = raw or ""
            values[col] = text
        rows.append(values)
    if not rows:
        return [], []
    header_cells = rows[0]
    width = max(header_cells) + 1 if header_cells else 0
    header = [header_cells.get(i, "") for i in range(width)]
    body = []
    for values in rows[1:]:
        record = [values.get(i, "") for i in range(width)]
        if any(cell != "" for cell in record):
            body.append(record)
    return header, body


def decode_file(data: bytes, extension: str, delimiter=None, has_header=None,
                encoding=None) -> tuple[list[str], list[list[str]]]:
    """Pick the decoder by lower-cased extension."""
    if extension == ".csv":
        return parse_delimited(data, delimiter, has_header, encoding)
    if extension == ".xlsx":
        return parse_workbook(data)
    raise FileDecodeError(f"unsupported extension {extension or '(none)'!r}")
