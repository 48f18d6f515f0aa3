"""Finding benchmark items in documents, also with small edits.

An item may differ from a passage by a number of edits that follows from its length. Cut into
one piece more than that, it has at least one piece without an edit, which therefore stands in
the document as it is. One automaton finds the pieces of all items in a single pass over a text;
each hit is verified with Myers' bit-parallel edit distance around it.

Case and the amount of white space don't matter. Null and empty texts contain nothing. Items
under a least length are too common to mean anything and match only whole texts; null and empty
items match nothing. Repeated rows and repeated items each have their own hits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from .scratch import small_batches

#: Characters of an item for each edit allowed in it.
CHARACTERS_PER_EDIT = 20
LEAST_CHARACTERS = 20
#: Characters of the items that tasks hold at once; larger sets take several passes.
BLOCK_CHARACTERS = 8_000_000


def plain(text: str | None) -> str:
    return " ".join(text.lower().split()) if text else ""


def best_match(item: str, text: str, most: int) -> int | None:
    """The least edit distance between the item and any part of the text, if at most this: Myers' bit vectors."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score, best = full, 0, len(item), len(item)
    for c in text:
        equal = masks.get(c, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
    return best if best <= most else None


class Items:
    """Benchmark items with an automaton over their pieces."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        import ahocorasick

        self.items = [(item_id, text, len(text) // CHARACTERS_PER_EDIT) for item_id, text in items if len(text) >= LEAST_CHARACTERS]
        self.whole = defaultdict(list)
        for item_id, text in items:
            if 0 < len(text) < LEAST_CHARACTERS:
                self.whole[text].append(item_id)
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces[text[a:b]].append((i, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """The items in a text by their number, each with its least distance."""
        text, found = plain(text), {}
        if not self.items or not text:
            return found
        tried = set()
        for end, (size, places) in self.automaton.iter(text):
            for i, offset in places:
                start = end + 1 - size - offset
                _, item, edits = self.items[i]
                if found.get(i) == 0 or (i, start) in tried:
                    continue
                tried.add((i, start))
                if text.startswith(item, max(start, 0)):
                    found[i] = 0
                    continue
                window = text[max(0, start - edits) : start + len(item) + edits]
                distance = best_match(item, window, edits)
                if distance is not None and distance < found.get(i, edits + 1):
                    found[i] = distance
        return found

    def hits(self, text: str | None) -> list[tuple[int | None, int]]:
        """(item_id, distance) of each item in a text."""
        return [(self.items[i][0], d) for i, d in self.find(text).items()] + [(i, 0) for i in self.whole.get(plain(text), [])]


def blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items, in blocks whose size is bounded."""
    held, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        text = plain(row.text)
        if held and size + len(text) > BLOCK_CHARACTERS:
            yield Items(held)
            held, size = [], 0
        held.append((row.item_id, text))
        size += len(text)
    yield Items(held)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, distance), one for each item that a document contains."""

    def hits(items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                texts = batch.column("text").to_pylist()
                rows = [(i, *hit) for i, text in enumerate(texts) for hit in items.hits(text)]
                which, ids, distances = (pa.array([r[k] for r in rows], pa.int64()) for k in range(3))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(which), ids, distances], ["doc_id", "item_id", "distance"])

        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, distance long")

    return reduce(DataFrame.unionAll, map(hits, blocks(benchmark)))


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no item, with all their columns."""

    def clean(rows: DataFrame, items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                yield batch.filter(pa.array([not items.hits(text) for text in batch.column("text").to_pylist()], pa.bool_()))

        return rows.mapInArrow(run, rows.schema)

    return reduce(clean, blocks(benchmark), docs)
