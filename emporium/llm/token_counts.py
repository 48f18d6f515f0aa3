"""Token counts of the sections of a text, from one encoding of the whole text.

A token's span follows from the lengths of the tokens before it. Spans and sections are both
sorted, so their interval join is a merge: a binary search of each span's ends among the
sections' starts. A token that crosses a boundary counts for the section that holds most of
its bytes, the earlier one at a tie. So the sections' counts add up to the text's.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import small_batches

#: How the byte-level rank files split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_ranks(path: str):
    """The encoder of a rank file, and the length in bytes of each token."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


def attribute(token_sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many tokens each section gets. starts: where the sections begin, the first at 0, ascending."""
    end = np.cumsum(token_sizes)
    begin = end - token_sizes
    first = np.searchsorted(starts, begin, "right") - 1
    last = np.searchsorted(starts, end - 1, "right") - 1
    for i in np.flatnonzero(first != last):
        cuts = np.clip(np.append(starts[first[i] : last[i] + 1], end[i]), begin[i], end[i])
        first[i] += int(np.argmax(np.diff(cuts)))
    return np.bincount(first, minlength=len(starts))


def section_starts(raw: bytes) -> np.ndarray:
    """Sections are lines: each begins after a line break, which ends the section before it."""
    breaks = np.flatnonzero(np.frombuffer(raw, np.uint8) == 10) + 1
    return np.append(0, breaks[breaks < len(raw)])


def section_token_counts(docs: DataFrame, ranks_path: str, *, text: str = "text") -> DataFrame:
    """Rows (doc_id, section, start, n_bytes, n_tokens), one for each line of each text.

    start is the section's place in the text's UTF-8 bytes. A null or empty text has one empty
    section without tokens. Rows with equal ids each have their own sections.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = load_ranks(ranks_path)
        for batch in small_batches(batches):
            found = []
            for value in batch.column("_text").to_pylist():
                raw = value.encode()
                starts = section_starts(raw)
                ids = np.array(encoding.encode_ordinary(value), np.int64)
                found.append((starts, np.diff(np.append(starts, len(raw))), attribute(sizes[ids], starts)))
            lengths = [len(f[0]) for f in found]
            which = pa.array(np.repeat(np.arange(len(found)), lengths))
            section = np.concatenate([np.arange(n) for n in lengths])
            columns = [np.concatenate([f[i] for f in found]) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(which), pa.array(section), *map(pa.array, columns)],
                ["doc_id", "section", "start", "n_bytes", "n_tokens"],
            )

    return rows.mapInArrow(run, "doc_id long, section long, start long, n_bytes long, n_tokens long")
