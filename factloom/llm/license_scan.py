"""Find licence notices in texts by a positional index of rare licence words.

The words of all notices are weighed by how few documents hold them.  Only
the rarest words of each notice are looked up; each of their places votes
for the notice at a relative position, and a notice counts when enough of
its rare words agree on one position and its key phrase stands there.
Short phrases that name a licence are found wherever they stand.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.positions import phrase_places, postings
from factloom.llm.shared import word_array

#: Phrases that name a licence by themselves, with their labels.
NAMES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)

#: Label, notice text, and the key phrase that must stand in it.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("cc-by", "Licensed under CC BY 4.0", "cc by 4 0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa 4 0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms "
            "of the GNU General Public License as published by the Free Software Foundation",
     "gnu general public license"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3",
     "gnu general public license version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted", "with or without fee is hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files", "hereby granted free of charge"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     "mozilla public license"),
)
#: Share of a notice's looked-up rare words that must agree on one position.
AGREEING = 0.6
#: Rare words taken from each notice.
RARE_PER_NOTICE = 6


def _words(text: str) -> list[str]:
    return re.findall(r"[0-9a-z]+", text.lower())


def _document_counts(docs: DataFrame, words: list[str], text_col: str) -> dict[str, int]:
    """In how many texts each word occurs; one row for each licence word."""
    held = F.array_intersect(F.array(*map(F.lit, words)), word_array(F.col(text_col)))
    rows = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return {w: 0 for w in words} | {r["word"]: r["count"] for r in rows}


def _find(words: list[str], part: list[str]) -> int:
    return next(i for i in range(len(words)) if words[i:i + len(part)] == part)


def _literal_table(spark: SparkSession, names: tuple[str, ...], rows: list[tuple]) -> DataFrame:
    """A few rows as literals of the plan."""
    cell = lambda v: F.array(*map(F.lit, v)) if isinstance(v, list) else (
        F.lit(None).cast("string") if v is None else F.lit(v))
    return spark.range(1).select(F.inline(F.array(*(
        F.struct(*(cell(v).alias(n) for n, v in zip(names, row, strict=True))) for row in rows))))


def _lookup_tables(spark: SparkSession, counts: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Phrases by their rarest word, and the rare words of each notice by position."""
    phrases, votes = [], []
    for text, label in NAMES:
        words = _words(text)
        rare = min(range(len(words)), key=lambda i: counts[words[i]])
        phrases.append((words[rare], rare, words, label, -1, 0))
    for number, (_, text, key) in enumerate(NOTICES):
        words, key_words = _words(text), _words(key)
        rare = min(range(len(key_words)), key=lambda i: counts[key_words[i]])
        phrases.append((key_words[rare], rare, key_words, None, number, _find(words, key_words)))
        first = {w: i for i, w in reversed([*enumerate(words)])}
        chosen = sorted(first, key=lambda w: (counts[w], first[w]))[:RARE_PER_NOTICE]
        votes += [(w, number, first[w], len(chosen)) for w in chosen]
    return (_literal_table(spark, ("term", "offset", "phrase", "label", "notice", "key_at"), phrases),
            _literal_table(spark, ("term", "notice", "notice_at", "n_rare"), votes))


def license_notices(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    agreeing: float = AGREEING) -> DataFrame:
    """Licence names and notices in every text.

    Columns: ``id_col``, ``n_words``, ``n_base`` (places of licence names),
    ``first_word`` and ``last_word`` (smallest and largest start of one, else
    null), ``base_labels``, ``labels`` (names and notices; distinct, sorted,
    comma-joined, empty if none) and ``score``: the largest share of a
    notice's rare words that agree on its position, at least 0.5 where a
    licence is named and 0 without any find.  Null and wordless texts have no
    finds.  Rows that repeat an id give one row.
    """
    spark = docs.sparkSession
    known = sorted({w for _, text, key in NOTICES for w in _words(text)}
                   | {w for text, _ in NAMES for w in _words(text)})
    counts = _document_counts(docs, known, text_col)
    phrases, votes = (F.broadcast(t) for t in _lookup_tables(spark, counts))
    terms = phrases.select("term").union(votes.select("term")).distinct()
    index = postings(docs, terms, max(len(_words(key)) for _, _, key in NOTICES), text_col, id_col)

    stands = phrase_places(index, phrases).where("exact")
    names = stands.where("label is not null").groupBy("id").agg(
        F.count("*").alias("n_base"), F.min("start").cast("bigint").alias("first_word"),
        F.max("start").cast("bigint").alias("last_word"), F.collect_set("label").alias("base"))

    shares = (index.select("id", "at", "term").join(votes, "term")
              .groupBy("id", "notice", (F.col("at") - F.col("notice_at")).alias("begins"))
              .agg((F.count("*") / F.max("n_rare")).alias("share")).where(F.col("share") >= agreeing))
    keys = stands.where("notice >= 0").select(
        "id", "notice", (F.col("start") - F.col("key_at")).alias("begins")).distinct()
    labels = F.array(*(F.lit(label) for label, _, _ in NOTICES))
    notices = shares.join(keys, ["id", "notice", "begins"]).groupBy("id").agg(
        F.collect_set(F.element_at(labels, F.col("notice") + 1)).alias("noticed"),
        F.max("share").alias("share"))

    none = F.array().cast("array<string>")
    base, noticed = F.coalesce("base", none), F.coalesce("noticed", none)
    joined = lambda a: F.concat_ws(",", F.array_sort(a))
    return (index.groupBy("id").agg(F.max("n_words").cast("bigint").alias("n_words"))
            .join(names, "id", "left").join(notices, "id", "left").select(
                F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"),
                "first_word", "last_word", joined(base).alias("base_labels"),
                joined(F.array_union(base, noticed)).alias("labels"),
                F.greatest(F.coalesce("share", F.lit(0.0)),
                           F.when(F.size(base) > 0, 0.5).otherwise(0.0)).alias("score")))
