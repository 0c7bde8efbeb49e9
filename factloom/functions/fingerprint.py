"""The fact fingerprint: SHA-256 of the identifying columns.

The text is ``kategori|elemen|tahun|nilai|satuan|source_ref`` with each null
part spelled ``null``.  The separator is not escaped and ``source_type`` is
not part of it, so keys stay compatible with tables loaded earlier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factloom.functions.numbers import decimal_text, number_text


def fingerprint_text(kategori: Column, elemen: Column, tahun: Column,
                     nilai_text: Column, satuan: Column, source_ref: Column) -> Column:
    parts = [kategori, elemen, tahun.cast("string"), nilai_text, satuan, source_ref]
    return F.concat_ws("|", *[F.coalesce(p, F.lit("null")) for p in parts])


def fingerprint(kategori: Column, elemen: Column, tahun: Column,
                nilai_text: Column, satuan: Column, source_ref: Column) -> Column:
    return F.sha2(fingerprint_text(kategori, elemen, tahun, nilai_text, satuan,
                                   source_ref), 256)


def fingerprint_of_double(kategori="kategori", elemen="elemen", tahun="tahun",
                          nilai="nilai", satuan="satuan", source_ref="source_ref") -> Column:
    """Fingerprint of a freshly parsed fact whose value is a double."""
    return fingerprint(F.col(kategori), F.col(elemen), F.col(tahun),
                       number_text(F.col(nilai)), F.col(satuan), F.col(source_ref))


def fingerprint_of_stored(kategori="kategori", elemen="elemen", tahun="tahun",
                          nilai="nilai", satuan="satuan", source_ref="source_ref") -> Column:
    """Fingerprint of a stored fact whose value is a decimal(18,4)."""
    return fingerprint(F.col(kategori), F.col(elemen), F.col(tahun),
                       decimal_text(F.col(nilai)), F.col(satuan), F.col(source_ref))
