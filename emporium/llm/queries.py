"""The corpus operators over the tables of a source folder; each query takes (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontamination, language_model, page_text, sentence_pieces, shingle_join, source_mix, substring_dedup, text_quality, token_counts, token_files, url_templates
from .scratch import new_folder

#: Hosts and path starts with a fixed verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's url judged by the rules, or else by its path template.

    The last number in a page's path is the id of its document, whose quality label counts for the page.
    """
    number = F.regexp_extract(url_templates.path_of(F.col("url")), r"([0-9]{1,18})[^0-9/]*/?$", 1)
    pages = _table(spark, source_dir, "pages").select("page_id", "url", number.try_cast("long").alias("doc_id"))
    labels = _table(spark, source_dir, "labels").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    return url_templates.judge_urls(pages.join(labels, "doc_id", "left"), URL_RULES)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality counts and whether it stays."""
    return text_quality.judge_quality(_table(spark, source_dir, "documents"))


def line_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many tokens each line of every document has."""
    return token_counts.section_token_counts(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def token_file_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written from all documents."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, source_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, folder, digest=True)


def piece_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of pieces, and digests of its ids and of the text decoded from them."""
    return sentence_pieces.piece_digests(_table(spark, source_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's main text."""
    return page_text.main_text(_table(spark, source_dir, "pages"))


def passages_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document, with passages that repeat left only where they come first."""
    return substring_dedup.remove_repeated_passages(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return decontamination.find_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the component of near duplicates it belongs to: three words, nine tenths in common."""
    return shingle_join.near_duplicates(_table(spark, source_dir, "documents"), width=3, percent=90)


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability by the language model; a fifth of the documents, picked by the id's checksum, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_texts(_table(spark, source_dir, "documents"), held_out)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document a training mix takes, and where in the training.

    The mix has half as many words again as there are. Sources weigh 3, 1 and 2 in turn; the first kind is
    used more in the beginning, the last kind more towards the end.
    """
    docs = _table(spark, source_dir, "documents")
    schedules = source_mix.repeated_schedules(docs, [[4, 2], [1], [1, 3]])
    return source_mix.mix_sources(docs, schedules, share=1.5, most=2)
