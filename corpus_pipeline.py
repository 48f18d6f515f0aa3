"""From raw documents to token ids: the corpus operators one after the other.

Each stage gets what its predecessor kept, as written tables, and returns documents with all
their columns; the last returns token ids. Stages can be run alone on any table of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import decontamination, sentence_pieces, shingle_join, substring_dedup, text_quality
from emporium.llm.scratch import id_side, result_only, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null, empty and very short texts go."""
    return text_quality.keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the least id.

    Of rows with equal ids one stays. Documents without an id all stay.
    """
    found = shingle_join.near_duplicates(docs)
    copies = stored(found.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    kept = docs.join(id_side(copies), "doc_id", "left_anti")
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    once = kept.join(id_side(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(id_side(repeated), "doc_id", "left_anti").unionAll(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; a text may become empty."""
    return substring_dedup.remove_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Rows (doc_id, lang, source, ids, decoded): each text's token ids, and the text they stand for."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.encode_texts(docs, model, keep=("doc_id", "lang", "source"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The token ids of the documents that all stages keep. Only these stay on disk."""

    def last_stage() -> DataFrame:
        docs = spark.read.parquet(f"{source_dir}/documents.parquet")
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
        return docs

    return result_only(last_stage, "token-ids")
