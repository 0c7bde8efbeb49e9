"""A trie of the beginnings that conversations share.

Every distinct run of first turns is a node.  Conversations are named turn by
turn with digests, equal ones are merged, and the rest is sorted and cut into
shards, so that nearly every subtree lies in one shard.  A shard's trie is a
sequence of parentheses, one pair for each node:

* the parenthesis that closes a node delimits its subtree; it is found in
  blocks that hold the least excess of open over closed parentheses;
* the rank of ``()`` pairs counts leaves;
* running sums over the nodes in order give conversations, leaves and savings
  of any subtree.

Only the spines at the cuts lie in several shards.  All figures of a node are
sums (or minima) over shards, because what is counted once belongs to the
first shard that holds it; so the copies of a spine node merge by grouping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factloom.llm.shared import saved

#: A shard holds about so many turns.
SHARD_TURNS = 250_000
#: Ids of equal conversations are written out in blocks of so many.
BLOCK_IDS = 1_000
#: Bytes of a turn's digest.
NAME = 16
NODES = {"place": pa.int64(), "parent": pa.int64(), "depth": pa.int64(), "least": pa.int64(),
         "parent_least": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(),
         "saved_tokens": pa.int64(), "ends": pa.string(), "spine": pa.string(), "parent_spine": pa.string()}


def find_close(excess: np.ndarray, opened: np.ndarray) -> np.ndarray:
    """Where each open parenthesis is closed: the first place after it with less excess.

    The search climbs over blocks, each twice as long as those below it, whose
    least excess is too high, and then descends to the place.  Excess changes
    by one at a time, so the greatest excess of a block is not needed.
    """
    levels = [excess]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append(np.minimum(below[::2], np.append(below[1::2], below[-1:] if len(below) % 2 else below[:0])))
    starts = np.concatenate([[0], np.cumsum([len(x) for x in levels])])
    least, wanted = np.concatenate(levels), excess[opened]
    at, level, left = opened + 1, np.zeros(len(opened), dtype=np.int64), np.arange(len(opened))
    while len(left):
        here, height = at[left], level[left]
        low = least[starts[height] + here] < wanted[left]
        climbs = ~low & (here % 2 == 1)
        at[left] = np.where(low, np.where(height > 0, 2 * here, here), np.where(climbs, (here + 1) // 2, here + 1))
        level[left] = height + climbs - (low & (height > 0))
        left = left[~(low & (height == 0))]
    return at


def range_min(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The least value of each range, from minima over ranges of doubling length."""
    found, span = np.empty(len(starts), dtype=values.dtype), 1
    while True:
        now = (sizes >= span) & (sizes < 2 * span)
        found[now] = np.minimum(values[starts[now]], values[starts[now] + sizes[now] - span])
        if len(values) <= span:
            return found
        values, span = np.minimum(values[:-span], values[span:]), 2 * span


def shared_turns(path: bytes, other: bytes) -> int:
    """How many turns two conversations begin with in common."""
    n = min(len(path), len(other)) // NAME
    a, b = (np.frombuffer(x, dtype=np.uint64, count=2 * n) for x in (path, other))
    differ = np.flatnonzero(a != b)
    return int(differ[0]) // 2 if len(differ) else n


def spine_names(path: bytes, depth: int) -> list[str]:
    """Digests of the first 0 to ``depth`` turns."""
    digest, names = hashlib.sha256(), []
    for d in range(depth + 1):
        names.append(digest.hexdigest())
        digest.update(path[d * NAME:(d + 1) * NAME])
    return names


def shard_trie(paths: list[bytes], chars: np.ndarray, n: np.ndarray, least: np.ndarray, ends: list[str],
               previous: bytes | None, following: bytes | None) -> dict[str, object]:
    """The nodes of one shard, whose distinct conversations are given in order.

    ``chars`` holds the lengths of all turns, ``n`` and ``least`` the number
    and the smallest id of equal conversations, ``previous`` and ``following``
    the nearest conversations of the shards on either side.
    """
    sizes = np.array([len(p) // NAME for p in paths])
    first = np.cumsum(sizes) - sizes
    shared = np.array([0, *map(shared_turns, paths, paths[1:])])
    new = sizes - shared

    # Each conversation closes what it does not share with the one before it and opens its own turns.
    closes = np.append(np.concatenate([[0], sizes[:-1]]) - shared, sizes[-1] + 1)
    opens = np.append(new, 0)
    steps = np.concatenate([[1], np.repeat(np.tile([-1, 1], len(opens)), np.column_stack([closes, opens]).ravel())])
    opened = np.flatnonzero(steps == 1)
    size = (find_close(np.cumsum(steps), opened) - opened + 1) // 2

    total = len(opened)
    place = np.arange(total)
    end = np.cumsum(new)  # the node where each conversation ends; one without new turns ends in the root
    row = np.repeat(np.arange(len(paths)), new)
    depth = np.concatenate([[0], place[1:] - (end - new)[row] + shared[row]])
    turn_chars = np.concatenate([[0], chars[first[row] + depth[1:] - 1]])
    order = depth * total + place
    parent = np.argsort(order)[np.searchsorted(np.sort(order), order - total) - 1]
    parent[0] = -1

    before = -1 if previous is None else shared_turns(previous, paths[0])
    after = -1 if following is None else shared_turns(paths[-1], following)
    last_spine = (place + size == total) & (depth <= after)
    owned = place > before
    leaf = steps[opened + 1] == -1
    leaf[-1] &= after < sizes[-1]  # the next shard may continue the last conversation

    def within(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[place + size] - sums[place]

    members, smallest = np.zeros(total, dtype=np.int64), np.full(total, np.iinfo(np.int64).max)
    members[end], smallest[end] = n, least
    texts = np.full(total, None, dtype=object)
    texts[end] = ends
    n_convs, smallest = within(members), range_min(smallest, place, size)
    spine = np.full(total, None, dtype=object)
    spine[:before + 1] = spine_names(paths[0], before)
    spine[last_spine] = spine_names(paths[-1], after)
    return {"place": place, "parent": parent, "depth": depth, "least": smallest,
            "parent_least": np.where(parent < 0, -1, smallest[parent]), "n_convs": n_convs,
            "n_children": np.bincount(parent[1:][owned[1:]], minlength=total), "n_leaves": within(leaf),
            "saved_tokens": within((n_convs - owned) * turn_chars), "ends": texts, "spine": spine,
            "parent_spine": np.where(parent < 0, None, spine[parent])}


def _named(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path, chars``: the digests of each conversation's turns, joined, and the turns' lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"),
                    F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("name"),
                    F.length(text).alias("chars"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")),
                                allowMissingColumns=True)
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.name", "")).alias("path"), F.col("turns.chars").alias("chars")))


def _distinct(named: DataFrame, shards: int) -> DataFrame:
    """``shard, path, chars, n, least, ends``: equal conversations merged, in shards of the sorted paths.

    ``ends`` is the SHA-256 of their ids.  A digest takes its input in order,
    so the ids of one group pass one task, as a stream of blocks.
    """
    blocks = named.groupBy("path", "chars", F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("least"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    types = pa.schema([("shard", pa.int32()), ("path", pa.binary()), ("chars", pa.list_(pa.int32())),
                       ("n", pa.int64()), ("least", pa.int64()), ("ends", pa.string())])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, path, chars, n, least, digest = TaskContext.get().partitionId(), None, None, 0, 0, None
        for batch in batches:
            rows = []
            for row_path, row_chars, row_n, row_least, ids in zip(
                    *(batch.column(c).to_pylist() for c in ("path", "chars", "n", "least", "ids"))):
                if row_path == path:
                    n += row_n
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    rows.append((shard, path, chars, n, least, digest.hexdigest()))
                path, chars, n, least, digest = row_path, row_chars, row_n, row_least, hashlib.sha256(ids.encode())
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types.types)), schema=types)
        if digest:
            rows = [(shard, path, chars, n, least, digest.hexdigest())]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types.types)), schema=types)

    return (blocks.repartitionByRange(shards, "path").sortWithinPartitions("path", "block")
            .mapInArrow(merge, "shard int, path binary, chars array<int>, n bigint, least bigint, ends string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of conversations, from the root without turns on.

    ``turns`` holds ``conv_id, turn, role, text``; turns are ordered by
    number, one without a number first, those of equal number by digest.  Null
    roles and texts are empty; rows without a ``conv_id`` are in no
    conversation.  ``conversations`` adds ids that may have no turns.  Without
    any conversation there is no node.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (characters of
    all turns in the subtree that need not be repeated) and ``ends_sha256``, a
    digest of the sorted ids of the conversations that end here.
    """
    shards = -(-turns.count() // shard_turns) or 1
    paths = saved(_distinct(_named(turns, conversations), shards), "conversation-paths")
    # Each shard also gets its neighbours' nearest conversations; there is one row per shard to order.
    beside, cuts = Window.orderBy("shard"), paths.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    guests = cuts.select("shard", F.lag("high").over(beside).alias("previous"), F.lead("low").over(beside).alias("following"))

    def build(shard: pa.Table) -> pa.Table:
        guest = shard.filter(pa.compute.is_null(shard["path"]))
        rows = shard.filter(pa.compute.is_valid(shard["path"])).sort_by("path")
        nodes = shard_trie(rows["path"].to_pylist(), rows["chars"].combine_chunks().flatten().to_numpy(),
                           rows["n"].to_numpy(), rows["least"].to_numpy(), rows["ends"].to_pylist(),
                           guest["previous"][0].as_py(), guest["following"][0].as_py())
        shard_of = pa.repeat(shard["shard"][0], len(nodes["place"]))
        return pa.table({"shard": shard_of} | {name: pa.array(nodes[name], kind) for name, kind in NODES.items()})

    fields = ", ".join(f"{name} {'string' if kind == pa.string() else 'bigint'}" for name, kind in NODES.items())
    nodes = saved(paths.unionByName(guests, allowMissingColumns=True).groupBy("shard")
                  .applyInArrow(build, f"shard int, {fields}"), "conversation-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spine = nodes.where("spine is not null").groupBy("spine", "parent_spine", "depth").agg(
        F.min("least").alias("least"), F.max("ends").alias("ends"), *sums)
    leasts = spine.select(F.col("spine").alias("parent_spine"), F.col("least").alias("merged_least"))
    # Children of a spine node look their parent up by its place in their own shard, never by its one name.
    parents = (nodes.where("spine is not null").select("shard", F.col("place").alias("parent"), F.col("spine").alias("parent_spine"))
               .join(leasts, "parent_spine").drop("parent_spine"))
    inner = nodes.where("spine is null").join(parents, ["shard", "parent"], "left").withColumn(
        "parent_conv_id", F.coalesce("merged_least", F.when(F.col("depth") > 0, F.col("parent_least"))))
    cut = spine.join(leasts, "parent_spine", "left").withColumn("parent_conv_id", F.col("merged_least"))
    columns = [F.col("least").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    return inner.select(*columns).unionByName(cut.select(*columns))
