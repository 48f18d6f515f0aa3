"""Hard negatives: for an anchor and a positive, rows of other labels that score almost as high.

Scores are inner products of vectors rounded to whole numbers. Few of them are computed. Every vector
is rotated and stored as one bit for each component, its sign, with its alignment: its inner product with that
code, taken as a unit vector. What the code leaves of the vector gets a code of its own in the same way, and so
on. An anchor's products with the codes are estimated by counting bits. Alignments times estimates add up to the
score but for what the last code leaves; that is at right angles to this code, so by Cauchy and Schwarz it adds no
more than the product of what it and the anchor have outside the code. Only rows whose interval reaches the
wanted scores are scored. The intervals are certain, so results are exact.

Anchors and rows are dealt into blocks, and each task compares one block of anchors with one of rows.
The first pass finds the positives, the second the negatives below each positive's score. A
task returns no more than the wanted number for each anchor or positive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import stored

#: The most anchors and rows that one task compares, about 50 MB of either for 64 components.
BLOCK_ANCHORS, BLOCK_ROWS = 1 << 16, 1 << 17
#: Codes for each vector. One leaves about 0.6 of its length, four leave an eighth.
CODES = 4
#: Bits for each component of an anchor when it is multiplied with codes.
PLANES = 8


def _matrix(vectors: pa.ChunkedArray | pa.Array, dims: int, scale: int) -> np.ndarray:
    """The vectors as rows of whole numbers; shorter ones are filled with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.asarray(vectors.value_lengths(), np.int64)
    values = np.floor(np.asarray(vectors.flatten(), np.float64) * scale)
    if (sizes == dims).all():
        return values.reshape(len(sizes), dims)
    matrix = np.zeros((len(sizes), dims))
    matrix[np.arange(dims) < sizes[:, None]] = values
    return matrix


def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation; it spreads each vector evenly over its components."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def _bits(positive: np.ndarray) -> np.ndarray:
    """Rows of truth values as rows of 64-bit words."""
    packed = np.packbits(positive, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def add_codes(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """Adds codes, the bits of all codes of a vector, align, their alignments, and rest, the length that the last one leaves."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dims)
        for batch in found:
            left, codes, align = _matrix(batch["embedding"], dims, scale) @ turn, [], []
            for _ in range(CODES):
                codes.append(_bits(left > 0))
                align.append(np.abs(left).mean(axis=1) * math.sqrt(dims))
                left -= np.where(left > 0, 1, -1) * np.abs(left).mean(axis=1)[:, None]
            added = [
                pa.array([row.tobytes() for row in np.hstack(codes)], pa.binary()),
                pa.array(list(np.transpose(align)), pa.list_(pa.float64())),
                pa.array(np.linalg.norm(left, axis=1)),
            ]
            yield pa.record_batch([*batch.columns, *added], [*batch.schema.names, "codes", "align", "rest"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(batches, f"{types}, codes binary, align array<double>, rest double")


class Block:
    """Rows to compare with anchors."""

    def __init__(self, rows: pa.Table, dims: int, scale: int):
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.values = _matrix(rows["embedding"], dims, scale)
        self.codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint64).reshape(len(self.ids), CODES, -1).transpose(1, 2, 0).copy()
        self.align = np.asarray(rows["align"].combine_chunks().flatten()).reshape(len(self.ids), CODES)
        self.rest = rows["rest"].to_numpy()
        self.turn = rotation(dims)

    def intervals(self, anchor: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and the highest score that each of these rows can have with an anchor."""
        turned, root = anchor @ self.turn, math.sqrt(len(anchor))
        low = turned.min()
        step = (turned.max() - low) / (2**PLANES - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(np.uint8)
        error = np.abs(turned - low - step * levels).sum() / root
        planes = _bits(np.vstack([(levels >> i) & 1 for i in range(PLANES)]) > 0)
        total = low * len(anchor) + step * levels.sum()
        middle, reach = np.zeros(len(at)), np.zeros(len(at))
        for number in range(CODES):
            align, above = self.align[at, number], np.zeros(len(at))
            for code, plane in zip(self.codes[number][:, at], planes.T):
                above += low * np.bitwise_count(code)
                counts = sum(np.bitwise_count(code & bits).astype(np.int32) << i for i, bits in enumerate(plane))
                above += step * counts
            product = (2 * above - total) / root
            middle += align * product
            reach += align * error
        square = anchor @ anchor
        outside = np.sqrt(np.maximum(square - np.maximum(np.abs(product) - error, 0) ** 2, 0))
        # The last term covers what floating-point numbers lose.
        reach += self.rest[at] * outside + 1e-9 * (math.sqrt(square) * (self.align[at, 0] + self.rest[at]) + 1)
        return middle - reach, middle + reach

    def scores(self, anchor: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.values[at] @ anchor

    def first(self, at: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Which of these rows have the highest scores, smaller ids first among equals."""
        if len(at) > count:
            near = np.flatnonzero(scores >= np.partition(scores, len(at) - count)[len(at) - count])
        else:
            near = np.arange(len(at))
        return near[np.lexsort((self.ids[at[near]], -scores[near]))[:count]]


def _positives(block: Block, anchor: dict, vector: np.ndarray, count: int, floor: int) -> Iterator[tuple]:
    """The rows of the anchor's label in this block that score highest."""
    at = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["vec_id"]))
    if len(at) > count:
        low, high = block.intervals(vector, at)
        at = at[high >= np.partition(low, len(at) - count)[len(at) - count]]
    scores = block.scores(vector, at)
    for i in block.first(at, scores, count):
        yield anchor["vec_id"], int(block.ids[at[i]]), int(scores[i])


def _negatives(block: Block, anchor: dict, vector: np.ndarray, count: int, floor: int) -> Iterator[tuple]:
    """For each of the anchor's positives, the rows of other labels in this block that score highest within its range."""
    wanted = [p["positive_score"] for p in anchor["positives"]]
    at = np.flatnonzero(block.labels != anchor["label"])
    low, high = block.intervals(vector, at)
    at = at[(low <= max(wanted)) & (100 * high >= floor * min(wanted))]
    scores = block.scores(vector, at)
    for positive, limit in zip(anchor["positives"], wanted):
        within = np.flatnonzero((scores <= limit) & (100 * scores >= floor * limit))
        for i in within[block.first(at[within], scores[within], count)]:
            yield anchor["vec_id"], positive["positive_id"], limit, int(block.ids[at[i]]), int(scores[i])


def _compare(anchors: DataFrame, rows: DataFrame, find: Callable, names: list[str], dims: int, scale: int, count: int, floor: int) -> DataFrame:
    """What `find` yields for each anchor and each block of rows."""
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows.count() / BLOCK_ROWS))
    layers = math.ceil(max(1, anchors.count()) / BLOCK_ANCHORS)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def task(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(anchors) and len(rows):
            block, vectors = Block(rows, dims, scale), _matrix(anchors["embedding"], dims, scale)
            for anchor, vector in zip(anchors.drop_columns(["embedding"]).to_pylist(), vectors):
                found.extend(find(block, anchor, vector, count, floor))
        columns = zip(*found) if found else [[] for _ in names]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

    left = anchors.withColumn("layer", dealt(layers)).withColumn("part", each(parts)).groupBy("layer", "part")
    right = rows.withColumn("part", dealt(parts)).withColumn("layer", each(layers)).groupBy("layer", "part")
    return left.cogroup(right).applyInArrow(task, ", ".join(f"{name} bigint" for name in names))


def _ranked(found: DataFrame, by: list[str], score: str, tie: str, count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, floor: int = 80, scale: int = 256) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `vectors` has vec_id, label and embedding. A score is the inner product of two vectors whose components x
    became floor(scale * x); it is exact up to 2**53. Higher scores come first, and smaller ids among equal ones.
    An anchor's positives are the first `positives` other rows of its label. For each, the first `negatives` rows of
    other labels are returned whose score is at most the positive's and at least `floor` percent of it. A
    positive below 0 has none.

    Rows with a null id, label, vector or component, or a component that isn't finite, take no part. Of rows
    with equal ids that with the least label, then vector, counts. Shorter vectors are filled with zeros. Other columns
    don't matter.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    once = sound.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.label", "row.embedding")
    once = stored(once, "vectors")
    dims = max(1, once.agg(F.max(F.size("embedding"))).first()[0] or 1)
    rows = stored(add_codes(once, dims, scale), "codes")
    anchors = rows.where(is_anchor).select("vec_id", "label", "embedding")
    near = _compare(anchors, rows, _positives, ["anchor_id", "positive_id", "positive_score"], dims, scale, positives, floor)
    near = _ranked(near, ["anchor_id"], "positive_score", "positive_id", positives).where("positive_score >= 0")
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = stored(anchors.join(near, "vec_id"), "anchors")
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = _compare(anchors, rows, _negatives, names, dims, scale, negatives, floor)
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
