"""Token counts of the parts of a text, from one encoding of the whole text.

A text is encoded once.  As the tokens of a byte-level vocabulary join up
to exactly the encoded text, their lengths give every token's span, and an
interval join assigns the spans to the text's sections.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "largest", "last")


@cache
def load_encoding(path: str):
    """The tokenizer of a ``.tiktoken`` rank file, and the byte length of each of its tokens.

    Kept for all tasks of a Python worker.
    """
    import tiktoken

    with open(path, "rb") as ranks:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks)}
    lengths = np.zeros(max(table.values()) + 1, dtype=np.int64)
    lengths[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), lengths


def section_starts(data: bytes) -> np.ndarray:
    """Byte offsets where the lines of a text begin; a line keeps its line feed."""
    breaks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10) + 1
    return np.concatenate([[0], breaks[breaks < len(data)]])


def allocate(token_ends: np.ndarray, starts: np.ndarray, size: int, rule: str) -> np.ndarray:
    """Tokens of each section, given all token ends and section starts.

    A token inside one section belongs to it.  One that crosses a boundary
    belongs to the section of its first byte (``first``), of its last byte
    (``last``), or to the one holding most of it, the earliest if several do
    (``largest``).
    """
    token_starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(starts, token_starts, side="right") - 1
    last = np.searchsorted(starts, token_ends - 1, side="right") - 1
    owner = first if rule == "first" else last.copy()
    if rule == "largest":
        section_ends = np.append(starts[1:], size)
        for i in np.flatnonzero(first != last):
            parts = np.arange(first[i], last[i] + 1)
            held = np.minimum(section_ends[parts], token_ends[i]) - np.maximum(starts[parts], token_starts[i])
            owner[i] = parts[held.argmax()]
    return np.bincount(owner, minlength=len(starts))


def section_tokens(docs: DataFrame, vocabulary: str | None = None, rule: str = "largest",
                   text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per line of every text: its place and its tokens.

    Columns: ``id_col``, ``section`` (from 0), ``start`` and ``length`` in
    UTF-8 bytes, ``n_tokens`` and ``doc_tokens``, the total of the text.  The
    counts of a text's sections add up to that total.  Null and empty texts
    have one empty section.  ``vocabulary`` is a ``.tiktoken`` rank file that
    every executor can read; by default ``byte_bpe_50k.tiktoken`` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.pandas_udf("start array<bigint>, length array<bigint>, n_tokens array<bigint>")
    def sections(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding, lengths = load_encoding(path)

        def of(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            if not text:
                return (np.zeros(1, dtype=np.int64),) * 3
            data, ends = text.encode(), np.cumsum(lengths[encoding.encode_to_numpy(text, disallowed_special=())])
            starts = section_starts(data)
            return starts, np.diff(np.append(starts, len(data))), allocate(ends, starts, len(data), rule)

        for batch in batches:
            yield pd.DataFrame([of(text) for text in batch], columns=["start", "length", "n_tokens"])

    found = docs.select(F.col(id_col), sections(text_col).alias("found"))
    total = F.aggregate("found.n_tokens", F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    parts = F.arrays_zip("found.start", "found.length", "found.n_tokens")
    return (found.select(id_col, total.alias("doc_tokens"), F.posexplode(parts).alias("section", "part"))
            .select(id_col, "section", "part.start", "part.length", "part.n_tokens", "doc_tokens"))
