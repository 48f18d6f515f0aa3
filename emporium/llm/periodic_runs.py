"""Stretches of words that repeat themselves with a period, such as a phrase said over and over.

Squares, two equal neighbours, are caught as words are appended. Each completed block whose size is
a power of two becomes a catcher for its size: the suffix of that size ending at each new word is
compared with the block, and an equal one puts both at some period from each other. A stretch with
three periods holds several blocks in a row that are caught at the same period; these squares are
merged, and extended word by word to both sides, into one run. A catcher of size h looks for periods from 2h
to 4h, so all of a size are open for 2h words each, and n words cost n comparisons for each size. In
numpy, the catchers of one size advance together, over all the words of many texts at once.

Small periods come first. What they cover is a repetition of a shorter period already and isn't
caught again, so that highly repetitive texts don't take longer than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import small_batches

#: Odd factors that mix the hashes of two halves into that of a block.
LEFT, RIGHT, BOTH, END = (np.uint64(pow(0x9E3779B97F4A7C15, i, 1 << 64)) for i in (1, 3, 5, 7))

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _doubled(blocks: np.ndarray, size: int) -> np.ndarray:
    """The hashes of all blocks of twice the size, from those of all blocks of this size."""
    later = blocks[size:]
    mixed = blocks[:-size] * LEFT + (later ^ (later >> np.uint64(31))) * RIGHT + END
    return (mixed ^ (mixed >> np.uint64(29))) * BOTH


class _Covered:
    """The runs found so far, to ask whether one of them holds a whole stretch."""

    def __init__(self, runs: list[tuple[int, int, int]]):
        self.starts, ends = np.array(sorted((s, s + n) for s, n, _ in runs), np.int64).reshape(-1, 2).T
        self.ends = np.maximum.accumulate(ends)

    def holds(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(len(start), bool)
        at = np.searchsorted(self.starts, start, "right") - 1
        return (at >= 0) & (self.ends[at] >= end)


def _caught(blocks: np.ndarray, size: int, first: int, last: int, covered: _Covered) -> Iterator[tuple[int, int, int]]:
    """Squares (start, end, period) with first <= period < last: words start to end recur one period later.

    `blocks` has the hash of the block of this size at each word. Only squares over three catchers in a row count.
    """
    windows = sliding_window_view(np.concatenate([blocks, np.zeros(last, np.uint64)]), last - first)[first::size]
    catchers = blocks[::size]
    equal = windows[: len(catchers)] == catchers[:, None]
    equal = equal[:-2] & equal[1:-1] & equal[2:]
    begins = np.arange(len(equal)) * size
    equal[covered.holds(begins, begins + 3 * size + last)] = False
    block, period = np.nonzero(equal)
    if not len(block):
        return
    order = np.lexsort((block, period))
    block, period = block[order], period[order]
    new = np.flatnonzero(np.append(True, (np.diff(block) != 1) | (np.diff(period) != 0)))
    last_of = np.append(new[1:], len(block)) - 1
    start, end, period = block[new] * size, (block[last_of] + 3) * size, period[new] + first
    fresh = ~covered.holds(start, end + period)
    yield from zip(start[fresh].tolist(), end[fresh].tolist(), period[fresh].tolist())


def find_runs(words: np.ndarray, shortest: int = 24, longest: int | None = None) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of an array of 64-bit values, by start and period.

    A run has at least `shortest` words (4 or more) and three times its smallest period, and can't be extended to
    either side. No run is longer than `longest`, if given.
    """
    runs: list[tuple[int, int, int]] = []
    longest = len(words) if longest is None else longest
    blocks, size, first, last = words * BOTH + END, 1, 1, 2  # no block hashes to 0, which stands for the end
    while 3 * first <= longest:
        covered = _Covered(runs)
        for start, end, period in _caught(blocks, size, first, last, covered):
            least = max(2 * period, shortest - period)
            if end - start + 2 * (size - 1) < least:
                continue
            low, high = max(0, start - size), min(len(words) - period, end + size)
            before = np.flatnonzero(words[low:start] != words[low + period : start + period])
            after = np.flatnonzero(words[end:high] != words[end + period : high + period])
            start = low + before[-1] + 1 if len(before) else low
            end = end + after[0] if len(after) else high
            if end - start >= least:
                runs.append((int(start), int(end - start + period), period))
        if last > 2:
            blocks, size = _doubled(blocks, size), 2 * size
        first, last = 2 * size, 4 * size
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _texts_with_runs(texts: list[bytes | None], shortest: int) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words joined by one space without what runs repeat."""
    split = [(text or b"").split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    # Each text is followed by a value of its own, which no run can hold.
    flat = np.empty(sizes.sum() + len(split), np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    for number, (words, begin) in enumerate(zip(split, begins.tolist())):
        flat[begin : begin + len(words)] = np.fromiter(map(hash, words), np.int64, len(words))
        flat[begin + len(words)] = number
    runs: list[list[dict]] = [[] for _ in split]
    for start, length, period in find_runs(flat.view(np.uint64), shortest, int(sizes.max(initial=0))):
        text = int(np.searchsorted(begins, start, "right")) - 1
        runs[text].append({"start": start - int(begins[text]), "length": length, "period": period})
    for number, found in enumerate(runs):
        if found:
            stays = np.ones(len(split[number]), bool)
            for run in found:
                stays[run["start"] + run["period"] : run["start"] + run["length"]] = False
            split[number] = list(compress(split[number], stays))
    return runs, [b" ".join(words) for words in split]


def periodic_runs(docs: DataFrame, shortest: int = 24) -> DataFrame:
    """Rows (doc_id, runs, collapsed), one for each row of `docs` (doc_id, text).

    runs: every run's start (the number of its first word, from 0), length and period in words, by start and
    period; collapsed: the text's words joined by one space, each run cut to its first period. Words
    are separated by ASCII white space. Null texts count as empty: no runs, and an empty text. Texts with fewer than
    `shortest` words have no runs. Rows with equal ids are documents of their own; other columns
    don't matter.
    """
    id_type = docs.schema["doc_id"].dataType

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in small_batches(found):
            runs, collapsed = _texts_with_runs(batch.column(1).to_pylist(), shortest)
            yield pa.record_batch([batch.column(0), pa.array(runs, run), pa.array(collapsed, pa.binary())], ["doc_id", "runs", "collapsed"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = rows.mapInArrow(batches, f"doc_id {id_type.simpleString()}, runs array<{RUN}>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def strongest_run(runs: Column) -> Column:
    """Of runs sorted by start and period, the first with the greatest length in periods; null without runs."""
    longer = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.lit(None).cast(RUN), lambda best, run: F.when(best.isNull() | longer(run, best), run).otherwise(best))
