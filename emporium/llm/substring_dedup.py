"""Removing passages that repeat across documents, by runs of consecutive sentences.

A text is cut after every sentence and clause mark, also those of scripts without spaces. From each cut a run begins: the next few
sentences, and as many more as it takes to reach a number of words, so that chance repeats of
short phrases don't count; fewer sentences are enough if they are long. The shortest such run that ends at a cut counts
too, so that the last short clauses of a passage go with it. Runs are hashed and counted over all documents. In all places but the first, in order of document id and place, the sentences of a
repeated run are removed; a passage therefore stays once, and equal passages are found wherever
they stand in a line.

What moves between tasks is one row of two numbers for each different run of a text. Repeats within
a text need no join, and of the texts themselves only those that lose something are shuffled.

Case and white space don't matter for equality. Null texts stay null, and a text without words
stays as it is. Rows with equal ids count as one document, as do those without an id, which come first. No rows are
added or dropped, and all columns stay; n_chars, where there is one, follows the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import id_side, result_only, small_batches, stored, unused_name

#: Sentences and words that a run has at least, and the words with which fewer sentences are enough.
SENTENCES, WORDS, MANY_WORDS = 3, 20, 50
#: So many bytes count as a word at least, for scripts that have no spaces between words.
WORD_BYTES = 15
SENTENCE = re.compile(rb"[^.!?,;:\n]*[.!?,;:\n]+\s*|[^.!?,;:\n]+\Z")
#: The same with the marks of Chinese, Japanese, Arabic and Hindi, and the bytes with which these begin.
WIDE_MARKS = ".!?,;:\n。、！，：；？،؛؟۔।"
WIDE_SENTENCE = re.compile(rf"[^{WIDE_MARKS}]*[{WIDE_MARKS}]+\s*|[^{WIDE_MARKS}]+\Z", re.ASCII)
WIDE_BYTES = sorted({mark.encode()[:-1] for mark in WIDE_MARKS if not mark.isascii()})
BASE = 0x9E3779B97F4A7C15
NO_ID = -(1 << 63)
#: A run with more than this part of all rows goes to all tasks in place of a shuffle; there can't be more such runs.
HOT_RUNS = 100_000


def sentences(raw: bytes) -> list[bytes]:
    if not raw.isascii() and any(start in raw for start in WIDE_BYTES):
        return [part.encode() for part in WIDE_SENTENCE.findall(raw.decode())]
    return SENTENCE.findall(raw)


def runs(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sentences' ends in a text, and the runs in order: their hashes, first and last sentences (the last exclusive)."""
    parts = sentences(raw)
    words = [part.lower().split() for part in parts]
    ends = np.cumsum([len(part) for part in parts], dtype=np.int64)
    sizes = np.cumsum([0, *(max(len(w), len(part) // WORD_BYTES) for w, part in zip(words, parts, strict=True))], dtype=np.int64)
    last = np.maximum(np.searchsorted(sizes, sizes[:-1] + WORDS), np.arange(len(parts)) + SENTENCES)
    last = np.minimum(last, np.searchsorted(sizes, sizes[:-1] + MANY_WORDS))
    last = last[: np.searchsorted(last, len(parts), "right")]
    first = np.arange(len(last))
    if not len(last):
        return ends, last.astype(np.uint64), first, last
    # Where no run from a sentence ends, the latest one that is long enough by then goes on to there.
    more = np.setdiff1d(np.arange(last[0], len(parts) + 1), last)
    first = np.append(first, np.searchsorted(last, more, "right") - 1)
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.append(last, more)[order]
    hashes = np.array([xxhash.xxh3_64_intdigest(b" ".join(w)) for w in words], np.uint64)
    powers = np.full(len(parts), BASE, np.uint64)
    powers[0] = 1
    inverse = np.full(len(parts), pow(BASE, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    sums = np.append(np.uint64(0), np.cumsum(hashes * np.cumprod(powers), dtype=np.uint64))
    return ends, (sums[last] - sums[first]) * np.cumprod(inverse)[first], first, last


def _run_rows(docs: DataFrame) -> DataFrame:
    """Rows (run, doc, again) for every different run of every text: whether it stands there more than once."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [np.unique(runs(text.encode())[1], return_counts=True) for text in batch.column("text").to_pylist()]
            docs_of = batch.column("doc").take(pa.array(np.repeat(np.arange(len(found)), [len(hashes) for hashes, _ in found])))
            hashes, counts = (np.concatenate(side) for side in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), docs_of, pa.array(counts > 1)], ["run", "doc", "again"])

    texts = docs.where("text IS NOT NULL").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
    return texts.mapInArrow(make, "run long, doc long, again boolean")


def _without(raw: bytes, repeats: np.ndarray) -> bytes:
    """The text without the sentences of these runs, and of runs that it has had before."""
    ends, hashes, first, last = runs(raw)
    gone = np.isin(hashes.view(np.int64), repeats)
    again = np.ones(len(hashes), bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    places = np.flatnonzero(gone | again)
    drop = np.zeros(len(ends) + 1, np.int64)
    np.add.at(drop, first[places], 1)
    np.subtract.at(drop, last[places], 1)
    kept, broken = [], False
    begins = [0, *ends[:-1].tolist()]
    for begin, end, dropped in zip(begins, ends.tolist(), np.cumsum(drop)[:-1].tolist(), strict=True):
        part = raw[begin:end]
        if dropped:
            broken |= b"\n" in part
            continue
        if broken and kept and b"\n" not in kept[-1][-1:]:
            kept.append(b"\n")  # what stood on different lines still does
        kept.append(part)
        broken = False
    return b"".join(kept)


def _repeats(docs: DataFrame) -> DataFrame:
    """Rows (doc, runs) for documents that lose something: the runs that an earlier document has."""
    rows = stored(_run_rows(docs), "sentence-runs")
    counts = rows.groupBy("run").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = stored(counts, "repeated-runs")
    hot = F.broadcast(repeated.where(F.col("n") > rows.count() / HOT_RUNS).select("run", "first"))
    others = rows.join(hot, "run", "left_anti").join(repeated.select("run", "first"), "run")
    later = rows.join(hot, "run").unionByName(others).where("doc != first").select("doc", "run")
    within = rows.where("again").select("doc", F.lit(None).cast("long").alias("run"))
    return later.unionAll(within).groupBy("doc").agg(F.collect_set("run").alias("runs"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with repeated passages left only where they come first."""
    columns = docs.columns
    doc, found = unused_name(docs, "doc"), unused_name(docs, "runs")
    repeats = result_only(lambda: _repeats(docs), "repeats").toDF(doc, found)
    same = F.coalesce("doc_id", F.lit(NO_ID)) == F.col(doc)
    losing = id_side(repeats.select(doc))
    touched = docs.join(losing, same, "left_semi").join(repeats, same)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            pairs = zip(batch.column("text").to_pylist(), batch.column(found), strict=True)
            texts = [None if text is None else _without(text.encode(), repeated.values.to_numpy()).decode() for text, repeated in pairs]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).select(columns)

    cleaned = touched.mapInArrow(cut, docs.schema)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return docs.join(losing, same, "left_anti").unionAll(cleaned)
