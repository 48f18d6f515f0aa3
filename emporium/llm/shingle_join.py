"""Near-duplicate documents by the exact Jaccard similarity of their word n-grams.

A document is the set of its shingles, the hashes of its runs of words. Sets are ordered from rare
to frequent shingles; two similar sets share one among their first few, their prefixes. The join
works on groups in place of documents:

1. Documents with equal sets form a class, and classes with equal prefixes and sizes a group.
2. In the list of groups of each prefix shingle, the group closest to the list's common text is
   compared with all others. Most members of large groups of copies are connected after that.
3. What is not connected yet is compared with the groups in its lists that belong to other
   components and have a fitting size, and with the rest of its own group if that fell into several. Together, both steps
   find every link that can change a component.

Group pairs pass by their sizes and by the places of the shared shingle; those that do are
expanded to classes. Each class has a small histogram of its shingles, and two histograms bound
what their sets can share: only pairs that pass this too are verified on whole sets. No list is
ever expanded into all its pairs.

Null texts and texts without words have empty sets and are linked with nothing. Texts with fewer
words than a shingle has are one shingle. Rows with equal ids count as one document. Rows without an id
take part only in the class of their text. Sets are compared by 64-bit hashes of their shingles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .scratch import id_side, result_only, small_batches, stored

#: Odd factors that set the words of a shingle apart.
FACTORS = np.array([pow(0x9E3779B97F4A7C15, 2 * i + 1, 1 << 64) for i in range(32)], np.uint64)
#: A shingle is frequent if it stands in so many documents of one batch; the order of sets needs no more.
FREQUENT = 3
#: Frequent shingles that tasks hold at most: those with more than this part of all occurrences.
FREQUENT_HELD = 1 << 20

#: Bits of a shingle that name its bin in the histogram of a set; bins count no further than this.
BIN_BITS, BIN_MOST = 7, 127

#: Texts are hashed in parts of about this many bytes.
PART_BYTES = 1 << 16
SPACE = re.compile(rb"[\x20\x09-\x0D]")
IN_WORD = np.array([not SPACE.match(bytes([b])) for b in range(256)])
BYTE_VALUES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


#: For parts that end with a word of ordinary length.
POWERS, INVERSES = (_powers(base, PART_BYTES + 1024) for base in (BASE, INVERSE))


def word_hashes(text: str) -> np.ndarray:
    """The hashes of a text's words, in order. A-Z count as lower case.

    A word's hash is a polynomial of its bytes, taken from running sums over a part of the text.
    """
    raw, found, at = text.encode().lower(), [], 0
    while at < len(raw):
        space = SPACE.search(raw, at + PART_BYTES)
        part = np.frombuffer(raw, np.uint8, (space.start() if space else len(raw)) - at, at)
        at += len(part)
        edges = np.flatnonzero(np.diff(IN_WORD[part], prepend=False, append=False))
        begins, ends = edges[::2], edges[1::2]
        known = len(part) <= len(POWERS)
        powers, inverses = (POWERS, INVERSES) if known else (_powers(BASE, len(part)), _powers(INVERSE, len(part)))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * powers[: len(part)], out=sums[1:])
        hashes = (sums[ends] - sums[begins]) * inverses[begins]
        found.append((hashes ^ (hashes >> np.uint64(32))) * FACTORS[-2])
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of a text as sorted integers."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return np.zeros(0, np.int64)
    size = min(width, len(hashes))
    count = len(hashes) - size + 1
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed += hashes[i : i + count] * FACTORS[i]
    mixed ^= mixed >> np.uint64(31)
    mixed *= FACTORS[-1]
    shingles = (mixed ^ (mixed >> np.uint64(29))).view(np.int64)
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def histogram(shingles: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall into each bin."""
    bins = (shingles.view(np.uint64) >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    return np.minimum(np.bincount(bins, minlength=1 << BIN_BITS), BIN_MOST).astype(np.int8)


def _frequent(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in many documents, sorted, and the logarithm of their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 16_000_000):
            sets = [shingle_set(text, width) for text in batch.column("text").to_pylist()]
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= FREQUENT
            yield pa.RecordBatch.from_arrays([pa.array(shingles[often]), pa.array(counts[often])], ["shingle", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "frequent-shingles")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # No more than FREQUENT_HELD shingles can each have more than that part of the total.
    found = counts.where(F.col("n") > total / FREQUENT_HELD).orderBy("shingle").toArrow()
    return found.column("shingle").to_numpy(), np.log2(np.maximum(found.column("n").to_numpy(), 1)).astype(np.int8) + 1


def _prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (doc_id, n, sum, squares, prefix, bins): a set's size, two sums that identify it, its rarest shingles and its histogram."""
    frequent, level = _frequent(docs, width)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, sums, squares, prefixes, bins = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, width)
                order = np.zeros(len(shingles), np.int8)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                    order = np.where(frequent[at] == shingles, level[at], 0)
                keep = len(shingles) + percent * len(shingles) // -100 + 1 if len(shingles) else 0
                sizes.append(len(shingles))
                sums.append(shingles.sum())
                squares.append((shingles * shingles).sum())
                prefixes.append(shingles[np.lexsort((shingles, order))[:keep]])
                bins.append(histogram(shingles))
            columns = [pa.array(x, pa.int64()) for x in (sizes, sums, squares)]
            lists = [pa.array(prefixes, pa.list_(pa.int64())), pa.array(bins, pa.list_(pa.int8()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, *lists], ["doc_id", "n", "sum", "squares", "prefix", "bins"])

    return docs.select("doc_id", "text").mapInArrow(make, "doc_id long, n long, sum long, squares long, prefix array<long>, bins array<tinyint>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """Rows (node, shingles)."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(text, width) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(make, "node long, shingles array<long>")


def _can_link(percent: int) -> Column:
    """Whether groups a and b can be similar, given their sizes and the places of a shared shingle."""
    size_a, size_b, place_a, place_b = (F.col(c) for c in ("a.n", "b.n", "a.place", "b.place"))
    least = F.least(size_a - place_a, size_b - place_b)
    return ((100 + percent) * least >= percent * (size_a + size_b)) & (
        100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)
    )


def _surplus(a: str, b: str) -> Column:
    """How many shingles of one set at least are not in the other, by their histograms."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.greatest(x - y, F.lit(0))), F.lit(0), lambda total, x: total + x)


def _links(docs: DataFrame, pairs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (u, v) of documents whose sets are similar enough; classes have each document's size and histogram."""
    pairs = pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where("u != v").distinct()
    for c in ("u", "v"):
        pairs = pairs.join(classes.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("bins").alias(f"bins_{c}")), c)
    most = F.least(F.col("n_u") - _surplus("bins_u", "bins_v"), F.col("n_v") - _surplus("bins_v", "bins_u"))
    pairs = stored(pairs.where((100 + percent) * most >= percent * (F.col("n_u") + F.col("n_v"))).select("u", "v"), "pairs")
    nodes = stored(pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct(), "paired")
    sets = stored(_sets(docs.join(id_side(nodes), "doc_id", "left_semi"), width), "shingle-sets")
    sides = [sets.select(F.col("node").alias(c), F.col("shingles").alias(f"of_{c}")) for c in ("u", "v")]
    shared, total = F.size(F.array_intersect("of_u", "of_v")), F.size("of_u") + F.size("of_v")
    return pairs.join(sides[0], "u").join(sides[1], "v").where(100 * shared >= percent * (total - shared)).select("u", "v")


def near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one for each document.

    Documents link if their sets' intersection is at least this percentage of their union.
    component_id is the least id that a document reaches by links, its own included.
    """
    return result_only(lambda: _components_of(docs, width, percent), "near-duplicates")


def _shared_lists(classes: DataFrame, members: DataFrame) -> DataFrame:
    """Rows (shingle, place, group, n, pivot): the groups with each prefix shingle that several have, and the group closest to the common text."""
    # One class of each group stands for it; most groups have no other.
    heads = classes.join(id_side(members.where("group != node").select("node")), "node", "left_anti")
    lists = heads.select(F.posexplode("prefix").alias("place", "shingle"), F.col("node").alias("group"), F.col("n").cast("int").alias("n"))
    # Most shingles of a prefix stand in one group alone; only the others' lists go on.
    often = lists.groupBy("shingle").agg(F.count("*").alias("size")).where("size > 1").select("shingle")
    entries = stored(lists.join(often, "shingle"), "shingle-entries")
    pivots = entries.groupBy("shingle").agg(F.min(F.struct("place", "group", "n")).alias("pivot"))
    return entries.join(pivots, "shingle")


def _mixed_lists(lists: DataFrame) -> DataFrame:
    """The lists with several components, with the component that has most of each."""
    lists = stored(lists, "shingle-lists")
    by_root = lists.groupBy("shingle", "root").agg(F.count("*").alias("size"))
    mixed = by_root.groupBy("shingle").agg(F.max(F.struct("size", "root")).alias("largest"), F.count("*").alias("roots")).where("roots > 1")
    return lists.join(mixed.select("shingle", F.col("largest.root").alias("largest")), "shingle")


def _candidates(lists: DataFrame, percent: int) -> DataFrame:
    """The pairs (part, other) of different components that share a list and can be similar.

    A list's different sizes and places are paired first. Members meet only where theirs fit, so that a list of
    many texts with the same common words, none of which can link, costs no more than its length.
    """
    values = ["shingle", "n", "place"]
    some = lists.where("root != largest")
    fitting = (
        some.select(*values).distinct().alias("a").join(lists.select(*values).distinct().alias("b"), "shingle").where(_can_link(percent))
        .select("shingle", "a.n", "a.place", F.col("b.n").alias("other_n"), F.col("b.place").alias("other_place"))
    )
    others = lists.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("n", "place", "root")], F.col("part").alias("other"))
    return (
        some.join(stored(fitting, "fitting-sizes"), values).join(others, ["shingle", "other_n", "other_place"])
        .where("root != other_root").select("part", "other").distinct()
    )


def _components_of(docs: DataFrame, width: int, percent: int) -> DataFrame:
    rows = result_only(lambda: _prefixes(docs, width, percent), "shingle-prefixes")
    same = ["n", "sum", "squares"]
    least = rows.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))
    classes = result_only(lambda: (
        least.where("node IS NOT NULL")
        .join(rows.select(*same, "prefix", "bins", F.col("doc_id").alias("node")), [*same, "node"])
        .dropDuplicates([*same, "node"])
        .select("node", "n", "prefix", "bins", F.xxhash64("prefix").alias("prefix_key"))
    ), "shingle-classes")

    keys = ["n", "prefix_key"]
    ids = classes.groupBy(*keys).agg(F.min("node").alias("group"))
    members = stored(classes.join(ids, keys).select("group", "n", "node"), "shingle-groups")
    shared = result_only(lambda: _shared_lists(classes, members), "shingle-lists")
    near = (
        shared.select(F.struct("group", "place", "n").alias("a"), F.col("pivot").alias("b"))
        .where((F.col("a.group") != F.col("b.group")) & _can_link(percent))
        .select("a.group", F.col("b.group").alias("v")).distinct()
    )
    within = members.select(F.col("node").alias("u"), F.col("group").alias("v"))
    near = near.join(members, "group").select(F.col("node").alias("u"), "v").unionAll(within)
    first = result_only(lambda: _links(docs, near, classes, width, percent), "links")

    # From here on a group is what one component has of it.
    placed = members.join(components(first), "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = stored(placed.groupBy("group", "n", "root").agg(F.min("node").alias("part")), "shingle-parts")
    members = stored(placed.join(parts, ["group", "root"]).select("part", "node"), "shingle-parts")
    # Parts of one group share their whole prefix, also where no other group has any of it: the group is one
    # more list. Its sets differ, so they have at most n - 1 shingles in common.
    split = parts.where((100 + percent) * (F.col("n") - 1) >= 2 * percent * F.col("n")).groupBy("group").agg(F.count("*").alias("parts")).where("parts > 1")
    own = parts.join(split, "group").select(F.col("group").alias("shingle"), F.lit(0).alias("place"), F.col("n").cast("int").alias("n"), "part", "root")
    own_lists = shared.join(parts.drop("n"), "group").select("shingle", "place", "n", "part", "root").unionAll(own)
    lists = result_only(lambda: _mixed_lists(own_lists), "shingle-lists")
    far = _candidates(lists, percent)
    others = members.select(F.col("part").alias("other"), F.col("node").alias("v"))
    far = far.join(members, "part").join(others, "other").select(F.col("node").alias("u"), "v")
    rest = result_only(lambda: _links(docs, far, classes, width, percent), "links")

    final = components(first.unionAll(rest))
    roots = stored(least.join(final, "node", "left").select(*same, F.coalesce("root", "node").alias("component_id")), "shingle-components")
    return rows.join(roots, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
