"""Alignment of the tokens that two vocabularies give the same text.

Both encodings cover the same bytes, a space and the text.  For every token
start an as-of join finds the other side's token that covers it.  Both
directions together give all overlapping tokens.  Where two of them also end
together, the text can be cut on both sides: these cuts bound the groups of
tokens that correspond, and the two tokens before a cut are linked.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.llm.shared import saved
from factloom.llm.token_counts import SPLIT

#: Texts are aligned together up to about so many characters; a longer text is aligned by itself.
CHUNK_CHARS = 400_000


def _printable_bytes() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, all other bytes in
    turn for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@cache
def byte_level_encoding(path: str):
    """The byte-level BPE of a ``tokenizers`` file, without its special tokens.

    The ids of such a vocabulary follow the order of its merges, so they serve
    as ranks.  Kept for all tasks of a Python worker.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    codes = _printable_bytes()
    ranks = {bytes(codes[c] for c in token): i for token, i in content["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@cache
def piece_encoding(path: str):
    """A ``sentencepiece`` model and the bytes of each of its pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())]
    return model, pieces


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For every token start of ``tokens``, the place of the token of ``others`` that covers it."""
    found = pd.merge_asof(tokens, others.assign(place=np.arange(len(others))), on="start", by="doc")
    return found["place"].to_numpy()


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of overlapping tokens; ``a`` and ``b`` hold ``doc, start``.

    Starts count on from document to document, and each document's tokens
    cover the same bytes on both sides.
    """
    of_a, of_b = covering(a, b), covering(b, a)
    later = a["start"].to_numpy()[of_b] < b["start"].to_numpy()  # equal starts are in the first join already
    return (np.concatenate([np.arange(len(a)), of_b[later]]),
            np.concatenate([of_a, np.flatnonzero(later)]))


def _side(ids: list[list[int]], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Token ids, ends and the table of starts of some documents' tokens."""
    counts = [len(i) for i in ids]
    flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=sum(counts))
    sizes = lengths[flat]
    ends = np.cumsum(sizes)
    return flat, ends, pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), counts), "start": ends - sizes})


class Aligner:
    """Aligns texts, given the files of a byte-level and of a piece vocabulary."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        self.a = byte_level_encoding(byte_level)
        self.b, self.pieces = piece_encoding(pieces)
        self.a_lengths = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        self.b_lengths = np.array([len(p) for p in self.pieces])
        names = [str(i) for i in range(max(len(self.a_lengths), len(self.pieces)))]
        #: Every id as text, before another id, before the other side's ids, and at the end of a group.
        self.names = np.array([n + mark for mark in ",|;" for n in names], dtype=object)
        self.width = len(names)

    def encoded(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both encodings of each text; none where a side does not give back its bytes."""
        a = [self.a.encode_ordinary(f" {text}") if text else [] for text in texts]
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            data = f" {text}".encode()
            if b"".join(map(self.pieces.__getitem__, b[i])) != data or self.a.decode_bytes(a[i]) != data:
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str | None]) -> list[tuple[int, int, str, np.ndarray, np.ndarray]]:
        """Per text: tokens of either side, the groups as text, and the linked ids of either side.

        A group is written as ``a1,a2|b1``; semicolons part the groups.
        """
        ids = self.encoded([text or "" for text in texts])
        (a, a_end, a_table), (b, b_end, b_table) = (
            _side(side, lengths) for side, lengths in zip(ids, (self.a_lengths, self.b_lengths)))
        if not len(a):
            none = np.empty(0, dtype=np.int32)
            return [(0, 0, "", none, none)] * len(texts)
        i, j = overlaps(a_table, b_table)
        together = a_end[i] == b_end[j]
        a_cut, b_cut = np.sort(i[together]), np.sort(j[together])
        a_size, b_size = np.diff(a_cut, prepend=-1), np.diff(b_cut, prepend=-1)

        # In the written order, a token comes after its own side's earlier tokens and the other side's
        # tokens of earlier groups; those of the second side also after the first side's of their own group.
        written = np.empty(len(a) + len(b), dtype=np.int64)
        a_code, b_code = a.astype(np.int64), b.astype(np.int64)
        a_code[a_cut] += self.width
        b_code[b_cut] += 2 * self.width
        written[np.arange(len(a)) + np.repeat(b_cut + 1 - b_size, a_size)] = a_code
        written[np.arange(len(b)) + np.repeat(a_cut + 1, b_size)] = b_code
        names = self.names[written].tolist()

        rows, a_at, b_at, cut = [], 0, 0, 0
        last_cuts = np.searchsorted(a_cut, np.cumsum([len(x) for x in ids[0]]) - 1, side="right").tolist()
        for a_ids, b_ids, next_cut in zip(*ids, last_cuts):
            a_next, b_next = a_at + len(a_ids), b_at + len(b_ids)
            rows.append((len(a_ids), len(b_ids), "".join(names[a_at + b_at:a_next + b_next])[:-1],
                         a[a_cut[cut:next_cut]], b[b_cut[cut:next_cut]]))
            a_at, b_at, cut = a_next, b_next, next_cut
        return rows


def _chunks(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``CHUNK_CHARS``, so that no batch of long texts is aligned at once."""
    sizes = np.cumsum(rows.column("size").to_numpy(zero_copy_only=False))
    at = 0
    while at < rows.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + CHUNK_CHARS, side="right")))
        yield rows.slice(at, end - at)
        at = end


def align_tokens(docs: DataFrame, folder: str | None = None, text_col: str = "text",
                 id_col: str = "doc_id") -> DataFrame:
    """The aligned tokens of every text: ``id_col, n_a, n_b, groups, a_linked, b_linked``.

    ``groups`` lists the ids of corresponding tokens, ``a1,a2|b1;a3|b2,b3``;
    ``a_linked`` and ``b_linked`` are the ids of the tokens that end together,
    pair by pair.  Null and empty texts have no tokens, and neither have texts
    that one of the vocabularies does not reproduce byte for byte.

    ``folder`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` and is
    readable for every executor; by default the one ``TOKENIZER_DIR`` names.
    A single text is aligned within one task.
    """
    at = folder or os.environ["TOKENIZER_DIR"]
    files = os.path.join(at, "byte_bpe_50k.json"), os.path.join(at, "piece_bpe_32k.model")
    types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files)
        for batch in batches:
            for part in _chunks(batch):
                columns = zip(*aligner.align(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *map(pa.array, columns, types)],
                    names=["id", "n_a", "n_b", "groups", "a_linked", "b_linked"])

    text = F.col(text_col)
    return docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"),
                       F.coalesce(F.length(text), F.lit(0)).alias("size")).mapInArrow(
        align, "id bigint, n_a bigint, n_b bigint, groups string, a_linked array<int>, b_linked array<int>"
    ).withColumnRenamed("id", id_col)


def link_counts(links: DataFrame) -> DataFrame:
    """``a, b, links, best`` for each pair of ids that is linked anywhere.

    ``best`` tells whether no other id is linked with ``b`` more often.
    Linked tokens end in the same bytes, so one is the end of the other: the
    table is bounded by the number of token endings in both vocabularies,
    under a million, however large the corpus is.
    """
    counts = links.groupBy("a", "b").agg(F.count("*").alias("links"))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best"))


def alignment_profile(docs: DataFrame, folder: str | None = None, text_col: str = "text",
                      id_col: str = "doc_id") -> DataFrame:
    """How each text's tokens align, and how usual its links are in the corpus.

    Columns: ``id_col, n_a, n_b, n_groups, n_links``, ``n_best`` (links with
    the id that their second token is linked with most often, ties included),
    ``count_sum`` (how often each link's pair of ids is linked, summed up)
    and ``groups_sha256``, a digest of the groups as text, empty where there
    are no tokens.  Every row counts, also those that repeat an id or have
    none.
    """
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = saved(align_tokens(docs, folder, text_col, id_col).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), "n_a", "n_b",
        F.size("a_linked").cast("bigint").alias("n_links"), digest.alias("groups_sha256"), "a_linked", "b_linked"),
        "aligned-tokens")
    links = aligned.select("row", F.explode(F.arrays_zip("a_linked", "b_linked")).alias("link")).select(
        "row", F.col("link.a_linked").alias("a"), F.col("link.b_linked").alias("b"))
    known = saved(link_counts(links), "token-links")
    sums = links.join(F.broadcast(known), ["a", "b"]).groupBy("row").agg(
        F.count_if("best").alias("n_best"), F.sum("links").alias("count_sum"))
    none = F.lit(0).cast("bigint")
    return aligned.join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"),
        "groups_sha256")
