import hashlib
import unicodedata

import pytest
from pyspark.sql import functions as F

from factloom.functions import (
    byte_size_text, clean_text, fingerprint, fold_key, fold_text, indonesian_number,
    number_text, shorten_label, value_prefix, value_stripped, year_prefix, year_stripped,
)
from factloom.functions.fingerprint import fingerprint_text

PARSE_CASES = [
    # text, API year, file year, API value, file value
    ("2021", 2021, 2021, 2021.0, 2021.0),
    ("Tahun 2021", None, 2021, None, 2021.0),
    ("2020/2021", 2020, 20202021, 2020.0, 20202021.0),
    ("2020-2021", 2020, 2020, 2020.0, 2020.0),
    ("2021.0", 2021, 20210, 2021.0, 2021.0),
    ("1,234.56", 1, 123456, 1234.56, 1234.56),
    ("1.234,56", 1, 123456, 1.23456, 1.23456),
    ("1.234.567", 1, 1234567, 1.234, 1.234),
    ("12,5", 12, 125, 125.0, 125.0),
    ("Rp 5,000", None, 5000, None, 5000.0),
    ("Rp. 5000", None, 5000, None, 0.5),
    ("85%", 85, 85, 85.0, 85.0),
    ("1e3", 1, 13, 1000.0, 13.0),
    ("10 m2", 10, 102, 10.0, 102.0),
    ("(500)", None, 500, None, 500.0),
    (".5", None, 5, 0.5, 0.5),
    ("0", 0, 0, 0.0, 0.0),
    ("-", None, None, None, None),
    ("n/a", None, None, None, None),
    ("", None, None, None, None),
    (" 2021", 2021, 2021, 2021.0, 2021.0),
    ("99999999999", None, None, 99999999999.0, 99999999999.0),
]


def test_number_parsing_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in PARSE_CASES], "t string")
    got = df.select(
        "t", year_prefix(F.col("t")).alias("a"), year_stripped(F.col("t")).alias("b"),
        value_prefix(F.col("t")).alias("c"), value_stripped(F.col("t")).alias("d"),
    ).collect()
    by_text = {r.t: (r.a, r.b, r.c, r.d) for r in got}
    for text, *expected in PARSE_CASES:
        assert by_text[text] == tuple(expected), text


def test_number_text_matches_javascript_spelling(spark):
    cases = [(25.0, "25"), (1e7, "10000000"), (1e-4, "0.0001"), (-0.0, "0"),
             (0.1 + 0.2, "0.30000000000000004"), (12345678.5, "12345678.5"),
             (1e21, "1e+21"), (1.5e-7, "1.5e-7"), (-42.125, "-42.125"),
             (1000000000000004.0, "1000000000000004"), (9999999999999999999.0,
                                                        "10000000000000000000")]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v double")
    got = [r.s for r in df.select(number_text(F.col("v")).alias("s")).collect()]
    assert got == [s for _, s in cases]


def test_fingerprint_golden_digests(spark):
    rows = [
        ("kesehatan", "Jumlah Puskesmas", 2021, 25.0, "Unit", "sample_kesehatan.csv",
         "d4328b4e32fa6ee8ae748daeda3e9f14edeccc52732cc27562726b6a4912bdb9"),
        ("kesehatan", "Jumlah Klinik", 2022, 45.0, "Unit", "sample_kesehatan.csv",
         "4a46f2c484b7d0591e1de822488e3ce0d83f8fd58d91c055fd9531cb1edada2d"),
        ("kesehatan", "Jumlah Rumah Sakit", 2023, 12.0, "Unit", "sample_kesehatan.csv",
         "ad85641af5281ed14eb3e5709f76ee2011e07c3ec010a97fd479d938d20fe367"),
        ("kesehatan", "Posyandu", 2020, None, None, "res-1",
         "13597fb88b772a2a20b163b563b04cee3f098b5019e53151aceac3bc4d8501fc"),
    ]
    df = spark.createDataFrame(rows, "k string, e string, t int, n double, s string, r string, h string")
    cols = [F.col(c) for c in "ket"] + [number_text(F.col("n"))] + [F.col(c) for c in "sr"]
    got = df.select(fingerprint(*cols).alias("fp"), "h",
                    fingerprint_text(*cols).alias("text")).collect()
    for r in got:
        assert r.fp == r.h
        assert r.fp == hashlib.sha256(r.text.encode()).hexdigest()


def test_clean_text_trims_unicode_white_space(spark):
    rows = [(" Puskesmas ",), ("\tA ",), ("\ufeffB",), ("  ",), (None,), ("a  b",)]
    df = spark.createDataFrame(rows, "x string")
    got = [r.c for r in df.select(clean_text(F.col("x")).alias("c")).collect()]
    assert got == ["Puskesmas", "A", "B", None, None, "a  b"]


def test_fold_key_ignores_case_accents_and_trailing_spaces(spark):
    df = spark.createDataFrame([("Café",), ("cafe",), ("CAFE ",), (" cafe",)], "x string")
    keys = [r.k for r in df.select(fold_key(F.col("x")).alias("k")).collect()]
    assert keys[0] == keys[1] == keys[2] == "cafe"
    assert keys[3] == " cafe"
    assert fold_text("Irigási Téknis ") == "irigasi teknis"


def test_display_formats(spark):
    df = spark.createDataFrame(
        [(1234567.891, 0), (0.125, 1023), (25.0, 1536), (None, 1048576), (-1234.5, 0)],
        "v double, b long")
    got = df.select(indonesian_number(F.col("v")).alias("n"),
                    byte_size_text(F.col("b")).alias("s")).collect()
    assert [r.n for r in got] == ["1.234.567,89", "0,13", "25", "-", "-1.234,5"]
    assert [r.s for r in got] == ["0 Bytes", "1023 Bytes", "1.5 KB", "1 MB", "0 Bytes"]
    labels = spark.createDataFrame([("abcdefgh",), ("abc",)], "x string").select(
        shorten_label(F.col("x"), 6).alias("l")).collect()
    assert [r.l for r in labels] == ["abc...", "abc"]
    with pytest.raises(ValueError):
        shorten_label(F.col("x"), 3)


def test_fold_key_follows_unicode_for_every_character(spark):
    def plain(text):
        decomposed = unicodedata.normalize("NFD", text.casefold())
        return "".join(c for c in decomposed if not unicodedata.combining(c))

    characters = [chr(c) for c in range(1, 0x110000) if unicodedata.category(chr(c)) not in ("Cn", "Co", "Cs")]
    rows = spark.createDataFrame([(c, f"x{c}y") for c in characters], "c string, text string")
    wrong = [r.c for r in rows.select("c", fold_key(F.col("text")).alias("key")).collect() if r.key != plain(f"x{r.c}y")]
    assert not wrong
    names = ["が한ﬁ", "か\u3099\u1112\u1161\u11abFI", "STRASSE", "straße  "]
    keys = [r.key for r in spark.createDataFrame([(n,) for n in names], "n string").select(fold_key(F.col("n")).alias("key")).collect()]
    assert keys[0] == keys[1] and keys[2] == keys[3] == fold_text("Straße")
