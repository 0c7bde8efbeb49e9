"""Near-duplicate groups by an exact n-gram Jaccard join over signature trees.

Two texts are linked when their sets of word n-grams have a Jaccard
similarity of at least a given one, 0.85 for 4-grams unless told otherwise.
The join loses no link:

1. Texts with equal sets form one class, which one of them stands for.
2. Each set is cut into parts by hash.  Linked sets differ in so few
   elements that at least one part is the same in both, so only texts that
   share a part need comparing.  All texts that share parts with the same
   first text are gathered into one neighbourhood.
3. Each set is also folded into a bitmap of about one bit per element.  Sets
   differ in at least as many elements as their bitmaps in bits, so most
   texts that only share a passage are told apart by these alone.  Texts that
   may be linked, directly or through others, form one neighbourhood anew.
4. In such a neighbourhood, texts are the leaves of a tree whose nodes hold the
   OR of the token bitmaps below them and their range of set sizes.  Two
   nodes are descended into together only if the bits they share allow a
   pair similar enough, and if the texts below are not all linked already.
5. Large neighbourhoods of both kinds are cut into blocks.  At first each block is compared
   only within itself and with the neighbourhood's first text, which links
   most copies of one text.  Texts that this leaves apart from the first text
   are then compared with all others, one pair of blocks in each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.llm.components import connected
from factloom.llm.shared import saved, small_side

NGRAM = 4
#: Percent of the union that two sets must have in common.
SIMILAR = 85
#: A comparison task gets about so many texts and set elements from each of its two blocks.
BLOCK_TEXTS = 500
BLOCK_ELEMENTS = 200_000
#: The same for comparisons of bitmaps, which take one or two bits for each element.
BITMAP_ELEMENTS = 20_000_000
#: The n-grams of so many texts are made at once; of most texts, these fit into a processor's cache.
TOGETHER = 32
FAN_OUT = 8


def _mix(values: np.ndarray) -> np.ndarray:
    """A mixing step for 64-bit hashes; products wrap."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _word_codes(texts: pd.Series | list[str | None]) -> Iterator[np.ndarray]:
    """Hashes of the words of each text in order; each distinct word of the batch is hashed once."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.values.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)  # faster than a list
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), dtype=np.uint64, count=len(distinct))
    places, ends = encoded.indices.to_numpy(), words.offsets.to_numpy()
    for start, end in zip(ends, ends[1:]):
        yield hashes[places[start:end]]


def _grams(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive codes."""
    grams = np.full(max(len(codes) - n + 1, 0), n, dtype=np.uint64)
    for i in range(n):
        grams = _mix(grams + codes[i:i + len(grams)])
    return grams


def ngram_sets(texts: pd.Series | list[str | None], ngram: int = NGRAM) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct n-grams; of all its words if it has fewer."""
    for some in batched(_word_codes(texts), TOGETHER):
        # N-grams that reach into the next text are left out below.
        joined, start = _grams(np.concatenate(some), ngram), 0
        for codes in some:
            if 0 < len(codes) < ngram:
                yield _grams(codes, len(codes))
            elif len(codes):
                grams = np.sort(joined[start:start + len(codes) - ngram + 1])
                yield grams[np.concatenate([[True], grams[1:] != grams[:-1]])]
            else:
                yield codes
            start += len(codes)


def _small(similar: int) -> int:
    """Sets below this size differ from a linked one in at most one element."""
    return -(-2 * similar // (100 - similar))


def _size_classes(size: int, similar: int) -> Iterator[tuple[int, int]]:
    """Smallest and largest size of the class of a set and of the next one it has partners in."""
    low = _small(similar)
    while low * 3 // 2 <= size:
        low = low * 3 // 2
    yield low, low * 3 // 2 - 1
    low = low * 3 // 2
    if 100 * size >= similar * low:
        yield low, low * 3 // 2 - 1


def part_keys(grams: np.ndarray, similar: int = SIMILAR) -> np.ndarray:
    """Keys of which any two linked, different sets have at least one in common.

    Sets up to ``largest`` elements differ in at most ``apart`` elements.  With
    ``apart + 1 + spare`` parts and at most ``spare`` of them empty, some part
    that is not empty is equal.  A set with more empty parts also gives the
    elements that come first by hash, one of which any two such sets share.
    """
    size, small, keys = len(grams), _small(similar), []
    if size * (100 - similar) < similar:  # any other set is less similar
        return np.empty(0, dtype=np.uint64)
    mixed = _mix(grams + np.uint64(1))
    if size <= small:
        whole = mixed.sum(dtype=np.uint64)
        keys += [np.array([whole], dtype=np.uint64), whole - mixed]
    if size >= small:
        high = mixed >> np.uint64(32)
        for low, largest in _size_classes(size, similar):
            apart = (100 - similar) * 2 * largest // (100 + similar)
            spare = 2 + apart // 16
            parts = apart + 1 + spare
            part = ((high * np.uint64(parts)) >> np.uint64(32)).astype(np.intp)
            sums = np.zeros(parts, dtype=np.uint64)
            np.add.at(sums, part, mixed)
            filled = np.flatnonzero(np.bincount(part, minlength=parts))
            salt = np.uint64(low << 32)
            keys.append(_mix(sums[filled] + salt + filled.astype(np.uint64)))
            if parts - len(filled) > spare:
                keys.append(_mix(grams[:size - (similar * size + 99) // 100 + 1] ^ (salt + np.uint64(7))))
    return np.concatenate(keys)


def folded(grams: np.ndarray) -> bytes:
    """A bitmap of a set, of the least power of two bits that is not below its size, 64 at least."""
    mask = np.zeros(max(64, 1 << (len(grams) - 1).bit_length()), dtype=bool)
    mask[grams & np.uint64(len(mask) - 1)] = True
    return np.packbits(mask, bitorder="little").tobytes()


def _described(text: Column, ngram: int, similar: int) -> Column:
    """Size, identity, part keys and bitmap of each text's set of n-grams."""

    @F.pandas_udf("size bigint, set_id string, keys array<bigint>, bits binary")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for grams in ngram_sets(texts, ngram):
                rows.append((len(grams), xxhash.xxh3_128_hexdigest(grams.tobytes()) if len(grams) else None,
                             part_keys(grams, similar).view(np.int64), folded(grams) if len(grams) else None))
            yield pd.DataFrame(rows, columns=["size", "set_id", "keys", "bits"])

    return described(text)


def possible_links(sizes: np.ndarray, bitmaps: list[bytes], similar: int = SIMILAR) -> list[tuple[int, int]]:
    """Pairs that connect all sets whose bitmaps allow a link.

    Sets are reached one from another, so a set is compared only with those
    not reached yet.  Linked sets have bitmaps of equal or neighbouring
    widths, of which the wider one is folded once more.
    """
    rows = [np.frombuffer(bits, dtype=np.uint64) for bits in bitmaps]
    widths = np.array([len(row) for row in rows])
    level = {int(w): np.flatnonzero(widths == w) for w in np.unique(widths)}
    table = {w: np.stack([rows[i] for i in places]) for w, places in level.items()}
    links, reached = [], np.zeros(len(rows), dtype=bool)
    for start in range(len(rows)):
        waiting = [] if reached[start] else [start]
        reached[start] = True
        while waiting:
            i = waiting.pop()
            own = len(rows[i])
            for width in (own // 2, own, own * 2):
                if width not in level:
                    continue
                left = ~reached[level[width]]
                others, these, row = level[width][left], table[width][left], rows[i]
                if width > own:
                    these = these[:, :own] | these[:, own:]
                elif width < own:
                    row = row[:width] | row[width:]
                apart = np.bitwise_count(these ^ row).sum(axis=1, dtype=np.int64)
                near = others[(100 + similar) * apart <= (100 - similar) * (sizes[others] + sizes[i])].tolist()
                reached[near] = True
                waiting += near
                links += [(i, j) for j in near]
    return links


class _Links:
    """Groups of linked texts within one task, and the links that joined them."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))
        self.found: list[tuple[int, int]] = []

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def add(self, i: int, j: int) -> None:
        self.parent[self.root(i)] = self.root(j)
        self.found.append((i, j))


def _tree(bits: list[int], sizes: list[int], members: list[int]) -> tuple:
    """A node ``(bitmap, least size, members, children)``; leaves have no children."""
    level = [(bits[i], sizes[i], [i], ()) for i in members]
    while len(level) > 1:
        above = []
        for at in range(0, len(level), FAN_OUT):
            nodes = level[at:at + FAN_OUT]
            joined = 0
            for node in nodes:
                joined |= node[0]
            above.append((joined, min(n[1] for n in nodes), [m for n in nodes for m in n[2]], nodes))
        level = above
    return level[0]


def tree_links(sets: list[np.ndarray], left: list[int], right: list[int],
               similar: int = SIMILAR) -> list[tuple[int, int]]:
    """Links that connect all linked sets of ``left`` with those of ``right``.

    Sets that are connected through others need no link of their own.  Both
    sides may be the same list, which is then joined with itself.
    """
    tokens, places = np.unique(np.concatenate(sets), return_inverse=True)
    ends, width = np.cumsum([len(s) for s in sets]), len(tokens)
    bits, at = [], 0
    for end in ends:
        mask = np.zeros(width, dtype=bool)
        mask[places[at:end]] = True
        bits.append(int.from_bytes(np.packbits(mask, bitorder="little").tobytes(), "little"))
        at = end
    sizes, links = [len(s) for s in sets], _Links(len(sets))
    near = lambda side: sorted(side, key=lambda i: (int(sets[i][0]), sizes[i]))
    roots = [_tree(bits, sizes, near(side)) for side in ((left,) if left == right else (left, right))]
    stack = [(roots[0], roots[-1])]
    while stack:
        a, b = stack.pop()
        if (100 + similar) * (a[0] & b[0]).bit_count() < similar * (a[1] + b[1]):
            continue
        if not a[3] and not b[3]:
            i, j = a[2][0], b[2][0]
            if i != j and links.root(i) != links.root(j):
                links.add(i, j)
            continue
        known = links.root(a[2][0])
        if a is not b and all(links.root(i) == known for i in a[2]) and all(links.root(i) == known for i in b[2]):
            continue
        if a is b:
            stack += [(x, y) for k, x in enumerate(a[3]) for y in a[3][k:]]
        elif a[3] and (not b[3] or len(a[2]) >= len(b[2])):
            stack += [(x, b) for x in a[3]]
        else:
            stack += [(a, y) for y in b[3]]
    return links.found


def _neighbourhoods(sets: DataFrame) -> DataFrame:
    """``hub, id, size`` for each text that shares a key with a hub, the first text that has the key."""
    # Partitioned by key once, for both the grouping and the join.
    places = sets.select("id", F.explode("keys").alias("key")).repartition("key")
    shared = places.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    members = saved(places.join(shared, "key").select("hub", "id").distinct()
                    .join(sets.groupBy("id").agg(F.max("size").alias("size")), "id"), "neighbourhoods")
    # Of a hub that lies in an earlier hub's neighbourhood together with all its texts, no pair is left to compare.
    homes = members.groupBy(F.col("id").alias("hub")).agg(F.min("hub").alias("home")).where("home < hub")
    known = members.select(F.col("hub").alias("home"), "id")
    open_hubs = members.join(homes, "hub").join(known, ["home", "id"], "left_anti").select("hub").distinct()
    return members.join(homes.join(open_hubs, "hub", "left_anti"), "hub", "left_anti")


def _blocks(of: Column, elements: int) -> Column:
    """Number of blocks for those rows of a group for which ``of`` holds."""
    return F.greatest(F.ceil(F.count_if(of) / BLOCK_TEXTS),
                      F.ceil(F.sum(F.when(of, F.col("size")).otherwise(0)) / elements))


def _numbers(end: Column) -> Column:
    """The numbers from 0 to below ``end``, which is at least 1."""
    return F.sequence(F.lit(0).cast("bigint"), end - 1)


def _first_tasks(members: DataFrame, elements: int) -> DataFrame:
    """Comparisons within blocks: ``hub, one, other, id, block``; the hub is in each of its blocks."""
    blocks = members.groupBy("hub").agg(_blocks(F.lit(True), elements).alias("blocks"))
    own = F.array(F.pmod(F.xxhash64("id"), F.col("blocks")))
    return (members.join(blocks, "hub")
            .withColumn("one", F.explode(F.when(F.col("id") == F.col("hub"), _numbers(F.col("blocks"))).otherwise(own)))
            .select("hub", "one", F.col("one").alias("other"), "id", F.col("one").alias("block")))


def _open_tasks(members: DataFrame, groups: DataFrame, elements: int) -> DataFrame:
    """Comparisons left after the first, in pairs of blocks: ``hub, one, other, id, block``.

    Texts already in the hub's group need no comparison with one another.
    The others, in the first blocks, are compared with every text.
    """
    large = members.groupBy("hub").agg(_blocks(F.lit(True), elements).alias("blocks")).where("blocks > 1").select("hub")
    group_of = members.join(large, "hub").join(groups, F.col("id") == F.col("node"), "left").select(
        "hub", "id", "size", F.coalesce("component", "id").alias("component"))
    hubs = group_of.where("id = hub").select("hub", F.col("component").alias("core"))
    placed = group_of.join(hubs, "hub").withColumn("linked", F.col("component") == F.col("core"))
    counts = placed.groupBy("hub").agg(_blocks(~F.col("linked"), elements).alias("apart"),
                                       _blocks(F.col("linked"), elements).alias("joined")).where("apart > 0")
    place, apart, joined = F.xxhash64("id"), F.col("apart"), F.col("joined")
    return (placed.join(counts, "hub")
            .withColumn("block", F.when(F.col("linked"), apart + F.pmod(place, joined)).otherwise(F.pmod(place, apart)))
            .withColumn("with", F.explode(_numbers(F.when(F.col("linked"), apart).otherwise(apart + joined))))
            .select("hub", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"),
                    "id", "block"))


def _compared(members: DataFrame, content: DataFrame, elements: int,
              compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links ``a, b`` that ``compare`` finds in the neighbourhoods; ``content`` has what it needs of each ``id``."""

    def found(tasks: DataFrame) -> DataFrame:
        return saved(content.join(small_side(saved(tasks, "comparisons")), "id").groupBy("hub", "one", "other")
                     .applyInArrow(compare, "a bigint, b bigint").where("a <> b").distinct(), "links")

    near = found(_first_tasks(members, elements))
    return near.union(found(_open_tasks(members, connected(near), elements))).distinct()


def _pairs(ids: pa.ChunkedArray, found: list[tuple[int, int]]) -> pa.Table:
    """The ids of pairs of row numbers."""
    ids = ids.to_pylist()
    return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.int64()),
                     "b": pa.array([ids[j] for _, j in found], pa.int64())})


def near_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", ngram: int = NGRAM,
                similar: int = SIMILAR) -> DataFrame:
    """``id_col, n_shingles, component_id, links`` for every row of ``docs``.

    Texts are linked when their sets of ``ngram`` consecutive words have at
    least ``similar`` percent of their union in common, from 67 to 99.
    ``component_id`` is the smallest id that links lead to, the row's own
    included.  ``links`` counts the links kept for the row's class of equal
    sets; links inside a connected group may be left out.  Null and wordless
    texts have no n-grams and stand alone.  Rows that repeat an id count as
    one text for the links; rows without an id are in no component.
    """
    rows = saved(docs.select(F.col(id_col).cast("bigint").alias("id"), _described(F.col(text_col), ngram, similar).alias("found"))
                 .select("id", "found.*"), "ngram-sets")
    sized = rows.where("size > 0")
    classes = sized.groupBy("set_id").agg(F.min("id").alias("first"), F.count("*").alias("texts"))
    # Keys are by far the largest column, so the few texts of a repeated set are taken out, not the others looked up.
    others = sized.select("id", "set_id").join(classes.where("texts > 1"), "set_id").where("id <> first")
    first = sized.where("id is not null").join(
        small_side(others.select("id", "set_id").distinct()), ["id", "set_id"], "left_anti")
    members = saved(_neighbourhoods(first), "members")

    # Most groups are small, and making a pandas table of each would take longer than comparing them.
    def compare_bitmaps(group: pa.Table) -> pa.Table:
        return _pairs(group["id"], possible_links(group["size"].to_numpy(), group["bits"].to_pylist(), similar))

    def compare_sets(group: pa.Table) -> pa.Table:
        sets, blocks = list(ngram_sets(group["text"].to_pylist(), ngram)), group["block"].to_pylist()
        # A repeated id may come with an empty text.
        sides = [[i for i, b in enumerate(blocks) if b == side and len(sets[i])]
                 for side in (group["one"][0].as_py(), group["other"][0].as_py())]
        return _pairs(group["id"], tree_links(sets, *sides, similar) if all(sides) else [])

    possible = connected(_compared(members, first.select("id", "size", "bits"), BITMAP_ELEMENTS, compare_bitmaps))
    close = saved(possible.select(F.col("component").alias("hub"), F.col("node").alias("id")).join(
        first.groupBy("id").agg(F.max("size").alias("size")), "id"), "members")
    # Texts are sent, not their sets, which are larger and compress badly.
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    links = _compared(close, texts, BLOCK_ELEMENTS, compare_sets)
    ends = links.select(F.explode(F.array("a", "b")).alias("first")).groupBy("first").agg(
        F.count("*").alias("links"))
    groups = classes.join(connected(links), F.col("first") == F.col("node"), "left").join(ends, "first", "left")
    return (rows.select("id", "size", "set_id")
            .join(groups.select("set_id", "first", "component", "links"), "set_id", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "first", "id").alias("component_id"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def drop_near_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", ngram: int = NGRAM,
                     similar: int = SIMILAR) -> DataFrame:
    """One text of each near-duplicate group, the one with the smallest id, with all columns.

    Rows without an id stay.
    """
    stays = near_groups(docs, text_col, id_col, ngram, similar).where(F.col(id_col) != F.col("component_id"))
    return docs.join(stays.select(F.col(id_col).alias("_goes")), F.col(id_col) == F.col("_goes"), "left_anti")
