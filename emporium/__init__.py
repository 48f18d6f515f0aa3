"""Batch and streaming analytics for an e-commerce real-time warehouse, built on Spark.

Raw app behaviour logs and database change events become cleaned detail layers,
dimension snapshots, order and payment wide tables, ten-second summaries of
visitors, products, provinces and keywords, and the daily reports read from them.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
