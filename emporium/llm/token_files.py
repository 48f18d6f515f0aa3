"""Token ids in compact binary files: canonical, length-limited Huffman codes in independent blocks.

`write_token_files` encodes each text once and stores the ids in ascending order of the
documents' ids. Ids are counted over the whole corpus; frequent ones get short codes. A block
holds the codes of some consecutive documents as one bit stream, and the bit offset of every
64th id, so that `read_token_files` decodes all stretches between those offsets side by side
through one table. Blocks are rows of Parquet files: Spark commits them as a whole and any
store that Spark reaches can hold them.

Null and empty texts have only the end id. Documents without an id come first; rows with equal
ids stand in the order of their texts' hashes. An empty table gives empty files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import small_batches, stored

#: Longest code in bits: bounds the decoding table to a million entries.
LONGEST_CODE = 20
#: Ids between two stored bit offsets.
STRETCH = 64
#: Ids after which a block closes; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
#: Words a worker remembers at most before it forgets those that it hasn't met for as long.
REMEMBERED = 500_000

CODES = "codes"
BLOCKS = "blocks"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Code length of each symbol (0: unused) with the least total, none above the longest: package-merge."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols have no codes of at most {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    packages, levels = weights[:0], []
    for _ in range(longest):
        items = np.append(weights, packages)
        order = np.argsort(items, kind="stable")
        levels.append(order < len(used))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(1)
    taken, found = 2 * len(used) - 2, np.zeros(len(used), np.int64)
    for is_leaf in reversed(levels):
        leaves = int(is_leaf[:taken].sum())
        found[:leaves] += 1
        taken = 2 * (taken - leaves)
    lengths[used] = found
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each symbol, and the symbols in the order of their codes."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    size = lengths[order].astype(np.int64)
    share = np.left_shift(1, 32 - size)  # of a code space of 32 bits
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(share) - share) >> (32 - size)
    return codes, order


class Coder:
    """Packs ids into bits and reads them back."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        self.codes, order = canonical_codes(lengths)
        self.bits = int(lengths.max(initial=1))
        size = np.left_shift(1, self.bits - self.lengths[order])
        self.symbol_at = np.repeat(order, size).astype(np.uint32)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream of the ids, and the bit offset of every STRETCH-th id."""
        size = self.lengths[ids]
        end = np.cumsum(size)
        begin = end - size
        place = begin >> 5  # of the 32-bit word in which a code begins; it ends there or in the next
        value = np.left_shift(self.codes[ids].astype(np.uint64), (64 - size - (begin & 31)).astype(np.uint64))
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(ids) else begin
        words = np.zeros(int(end[-1]) // 32 + 3 if len(ids) else 2, np.uint32)
        if len(ids):
            joined = np.add.reduceat(value, first)
            words[place[first]] += (joined >> np.uint64(32)).astype(np.uint32)
            words[place[first] + 1] += (joined & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return words.astype(">u4").tobytes(), begin[::STRETCH].astype(np.int64)

    def unpack(self, stream: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """The ids of a stream: all stretches advance together, one id a step."""
        words = np.frombuffer(stream, ">u4").astype(np.uint64)
        out = np.zeros((len(offsets), STRETCH), np.uint32)
        at, last = offsets.copy(), 32 * (len(words) - 2)
        for step in range(min(STRETCH, count)):
            place = at >> 5
            window = (words[place] << np.uint64(32)) | words[place + 1]
            window = (window << (at & 31).astype(np.uint64)) >> np.uint64(64 - self.bits)
            out[:, step] = found = self.symbol_at[np.minimum(window, len(self.symbol_at) - 1)]
            at = np.minimum(at + self.lengths[found], last)
        return out.ravel()[:count]


class WordEncoder:
    """Encodes texts word by word with a tokenizer whose tokens never span white space.

    Each distinct word goes through the tokenizer once; ASCII letters are lower-cased first,
    as the tokenizer does itself, unless the text may hold one of its special tokens.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != [
            i for word in ("A", "b") for i in self.tokenizer.encode(word, add_special_tokens=False).ids
        ]:
            raise ValueError("this tokenizer keeps white space or case")
        self.size = self.tokenizer.get_vocab_size()
        self.kind = np.uint16 if self.size <= 1 << 16 else np.uint32
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        cut = [(raw if b"<|" in raw else raw.lower()).split() for raw in map(str.encode, texts)]
        wanted = set().union(*cut)
        if len(self.known) + len(wanted) > REMEMBERED:
            self.known, self.older = {}, self.known
        missing = [word for word in wanted if word not in self.known]
        self.known.update((word, self.older[word]) for word in missing if word in self.older)
        new = [word for word in missing if word not in self.older]
        found = self.tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
        self.known.update((word, np.array(x.ids, self.kind).tobytes()) for word, x in zip(new, found, strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """One encoder per worker process."""
    return WordEncoder(path)


def _encoded(docs: DataFrame, tokenizer_path: str, end_id: int, text: str) -> DataFrame:
    """Rows (part, at, doc_id, n_tokens, ids): at counts the ids before a document in its part."""
    rows = (
        docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("_text"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = load_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = encoder.kind(end_id).tobytes()
        for batch in small_batches(batches):
            ids = [x + end for x in encoder.encode(batch.column("_text").to_pylist())]
            sizes = np.array([len(x) for x in ids], np.int64) // len(end)
            before = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            parts = pa.array(np.full(len(ids), part), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [parts, pa.array(before), batch.column("doc_id"), pa.array(sizes), pa.array(ids, pa.binary())],
                ["part", "at", "doc_id", "n_tokens", "ids"],
            )

    return rows.mapInArrow(run, "part long, at long, doc_id long, n_tokens long, ids binary")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, *, end_id: int, text: str = "text") -> None:
    """Write the texts' ids, each text closed by end_id, to new files in this folder."""
    spark = docs.sparkSession
    encoder = load_encoder(tokenizer_path)
    kind, symbols = encoder.kind, max(encoder.size, end_id + 1)
    rows = stored(_encoded(docs, tokenizer_path, end_id, text), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(symbols, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                total += np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=symbols)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    # At most one row for each entry of the vocabulary, and one for each partition.
    counts = np.zeros(symbols, np.int64)
    for row in rows.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    sizes = dict(rows.groupBy("part").agg(F.sum("n_tokens")).collect())
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]
    lengths = code_lengths(counts)
    spark.createDataFrame(
        [(i, int(lengths[i])) for i in np.flatnonzero(lengths).tolist()], "id long, length long"
    ).coalesce(1).write.parquet(f"{folder}/{CODES}")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(lengths)
        group: list[tuple[int, int, int, bytes]] = []
        part, held = None, 0
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("part", "at", "doc_id", "n_tokens", "ids"))
            for here, at, doc_id, size, ids in zip(*columns, strict=True):
                follows = group and here == part and at == group[-1][0] + group[-1][2]
                if group and (not follows or held + size > BLOCK_IDS):
                    yield block(coder, before[part], group)
                    group, held = [], 0
                part, held = here, held + size
                group.append((at, doc_id, size, ids))
        if group:
            yield block(coder, before[part], group)

    def block(coder: Coder, base: int, group: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        stream, offsets = coder.pack(np.frombuffer(b"".join(g[3] for g in group), kind))
        values = [[base + group[0][0]], [[g[1] for g in group]], [[g[2] for g in group]], [offsets], [stream]]
        kinds = [pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(v, k) for v, k in zip(values, kinds, strict=True)], ["start", "doc_ids", "sizes", "offsets", "stream"]
        )

    schema = "start long, doc_ids array<long>, sizes array<long>, offsets array<long>, stream binary"
    rows.mapInArrow(pack, schema).write.parquet(f"{folder}/{BLOCKS}")


def read_token_files(spark: SparkSession, folder: str, *, digest: bool = False) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids), start being the number of ids before the document.

    With digest, ids_crc32 takes the place of ids: the CRC-32 of the ids as little-endian
    unsigned 32-bit integers.
    """
    table = spark.read.schema("id long, length long").parquet(f"{folder}/{CODES}").collect()  # the vocabulary
    lengths = np.zeros(max((row.id for row in table), default=0) + 1, np.uint8)
    for row in table:
        lengths[row.id] = row.length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, sizes, offsets, stream = (column[row] for column in batch.columns)
                size = sizes.values.to_numpy()
                ids = coder.unpack(stream.as_py(), offsets.values.to_numpy(), int(size.sum()))
                ends = np.cumsum(size)
                parts = [ids[a:b] for a, b in zip((ends - size).tolist(), ends.tolist(), strict=True)]
                last = (
                    pa.array([zlib.crc32(x.astype("<u4")) for x in parts], pa.int64())
                    if digest
                    else pa.array(parts, pa.list_(pa.int64()))
                )
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - size), sizes.values, last],
                    ["doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"],
                )

    schema = "start long, doc_ids array<long>, sizes array<long>, offsets array<long>, stream binary"
    blocks = spark.read.schema(schema).parquet(f"{folder}/{BLOCKS}")
    return blocks.mapInArrow(run, f"doc_id long, start long, n_tokens long, {'ids_crc32 long' if digest else 'ids array<long>'}")
