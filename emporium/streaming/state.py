"""What the streaming jobs do in Python on executors: Arrow tables in, Arrow tables out."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Rows that are gathered before they are cut down again.
GATHERED = 100_000


def _first_of_each(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("received_at", "ascending"), ("log_id", "ascending")])
    numbered = rows.select(["mid", "visit_date"]).append_column("row", pa.array(range(len(rows)), pa.int64()))
    return rows.take(numbered.group_by(["mid", "visit_date"]).aggregate([("row", "min")])["row_min"])


def first_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first arriving row of each device and day, of all rows of a task.

    Rows are cut down whenever as many have come as were left the last time, so that each is sorted only a few times.
    """
    kept, size, left = [], 0, 0
    for batch in batches:
        kept.append(pa.Table.from_batches([batch]))
        size += len(batch)
        if size > max(GATHERED, 2 * left):
            kept = [_first_of_each(pa.concat_tables(kept))]
            size = left = len(kept[0])
    if kept:
        yield from _first_of_each(pa.concat_tables(kept)).to_batches()
