"""Structured Streaming forms of the warehouse jobs.

Each job reads folders of arriving files (or any streaming source with the same schema),
keeps its state in a checkpoint, and appends to a file sink or writes idempotently per
batch id from `foreachBatch`, so a restart never loses or doubles output.
"""
