"""Batch jobs: how the layers of the warehouse are built from the raw inputs, and the
queries that read them."""
