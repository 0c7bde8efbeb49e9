"""Best-fit packing of texts into windows of a fixed size, with conflicts.

Windows ("bins") are kept in order of the room left in them, and each
carries one bitmap of the sources and one of the duplicate clusters it
holds.  A text goes to the tightest bin that it fits into and that holds
neither its source nor its cluster: the search starts at the first bin with
enough room and moves on to the next until one is compatible.

Texts are dealt evenly over shards of a fixed size, which are packed
independently, so tasks stay small however large the corpus or one source.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_PIECES = 2_048
CAPACITY = 4_096


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin number and offset in it for each piece, in the given order."""
    rooms: list[tuple[int, int]] = []
    held: list[list[int]] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        of_source, of_cluster = 1 << source, 1 << cluster
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and (held[rooms[at][1]][0] & of_source or held[rooms[at][1]][1] & of_cluster):
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(held)
            held.append([0, 0])
        placed.append((number, capacity - room))
        held[number][0] |= of_source
        held[number][1] |= of_cluster
        if room > size:
            insort(rooms, (room - size, number))
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Pack texts given as ``doc_id, size, source, cluster``.

    A text longer than ``capacity`` is cut into full pieces, which fill a bin
    each, and a rest.  Returns one row per piece: ``doc_id``, ``start`` and
    ``length`` in the text, ``bin_id`` and ``bin_offset``.  Texts without
    size, or of size 0, get one piece of length 0.  A null source or cluster
    conflicts with nothing.  Larger pieces are placed first; ties go by
    ``doc_id``.
    """
    size = F.coalesce(F.col("size").cast("bigint"), F.lit(0))
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(size - 1, F.lit(0)), F.lit(capacity).cast("bigint"))
    shards = max(1, -(-pieces.count() // shard_pieces))
    cut = (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "size", "source", "cluster"), F.lit(shards)))
           .select("shard", "doc_id", "source", "cluster", size.alias("size"), F.explode(starts).alias("start"))
           .withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(capacity))).drop("size"))
    id_type = pieces.schema["doc_id"].dataType.simpleString()

    def shard_bins(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        codes = []
        for col in ("source", "cluster"):
            own, known = pd.factorize(rows[col])
            alone = (own < 0).cumsum() + len(known) - 1
            codes.append([int(a if c < 0 else c) for c, a in zip(own, alone, strict=True)])
        placed = best_fit(rows["length"].tolist(), *codes, capacity)
        first = int(rows["shard"].iloc[0]) << 32
        return pd.DataFrame({"doc_id": rows["doc_id"], "start": rows["start"], "length": rows["length"],
                             "bin_id": [first + n for n, _ in placed], "bin_offset": [o for _, o in placed]})

    return cut.groupBy("shard").applyInPandas(
        shard_bins, f"doc_id {id_type}, start bigint, length bigint, bin_id bigint, bin_offset bigint")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, text_col: str = "text",
                   source_col: str = "source", id_col: str = "doc_id",
                   cluster_col: str | None = None) -> DataFrame:
    """Pack whole texts by their size in UTF-8 bytes.

    ``cluster_col`` names the group of copies a text belongs to; without it,
    equal texts form a cluster.
    """
    return pack(docs.select(
        F.col(id_col).alias("doc_id"), F.octet_length(text_col).alias("size"),
        F.col(source_col).alias("source"), (F.col(cluster_col) if cluster_col else F.xxhash64(text_col)).alias("cluster")), capacity)
