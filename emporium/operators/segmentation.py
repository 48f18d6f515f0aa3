"""Words of search phrases and product names, by a dictionary with frequencies.

Each run of letters and digits is cut into the words that are most probable together: the best path through
all dictionary words that stand in it. Chinese characters outside of any word stay alone, and other letters
and digits in a row stay together.

Equal runs are cut once. What stands where is found by joining all short parts of a run with the dictionary,
and the best path is one pass over its positions, so nothing is compared in pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = r"[\p{L}\p{N}]+"
#: What stands at a position if no dictionary word does.
PIECE = r"^(\p{IsHan}|[^\p{IsHan}]+)"
#: The middle of a row of letters and digits that aren't Chinese; words don't end there.
WITHIN = r"^[^\p{IsHan}]{2}$"

#: From the last position to the first: the best score from there on, and the length of its first word.
BEST = """
    transform(aggregate(
        sequence(n - 1, 0, -1), array(named_struct('score', 0D, 'size', 0)),
        (later, i) -> concat(array(array_max(transform(
            concat(array(named_struct('size', length(regexp_extract(substring(run, i + 1), piece, 1)), 'score', unknown)),
                   coalesce(found[i], cast(array() AS array<struct<size:int,score:double>>))),
            word -> named_struct('score', word.score + later[word.size - 1].score, 'size', word.size)
        ))), later)
    ), best -> best.size)
"""
WORDS = """
    aggregate(sequence(0, n - 1), named_struct('next', 0, 'words', cast(array() AS array<string>)),
        (done, i) -> if(i = done.next, named_struct('next', i + sizes[i], 'words', concat(done.words, array(substring(run, i + 1, sizes[i])))), done),
        done -> done.words)
"""


def words_of_runs(runs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rows (run, words) for distinct runs of letters and digits in lower case. `dictionary` has word and freq."""
    total, longest = dictionary.agg(F.sum("freq"), F.max(F.length("word"))).first()
    known = dictionary.select(F.lower("word").alias("word"), F.log(F.col("freq") / F.lit(float(total or 1))).alias("score"))
    known = known.groupBy("word").agg(F.max("score").alias("score"))
    sized = runs.withColumn("n", F.length("run"))
    starts = sized.select("run", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
    parts = starts.select("run", "i", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest or 1), F.col("n") - F.col("i")))).alias("size"))
    parts = parts.where(~F.expr("substring(run, i + size, 2)").rlike(WITHIN)).withColumn("word", F.expr("substring(run, i + 1, size)"))
    found = parts.join(known, "word").groupBy("run", "i").agg(F.collect_list(F.struct("size", "score")).alias("words"))
    found = found.groupBy("run").agg(F.map_from_entries(F.collect_list(F.struct("i", "words"))).alias("found"))
    # An unknown piece counts as rarer than any word.
    unknown = F.log(F.lit(0.5 / float(total or 1)))
    lattice = sized.join(found, "run", "left").withColumn("piece", F.lit(PIECE)).withColumn("unknown", unknown)
    return lattice.withColumn("sizes", F.expr(BEST)).select("run", F.expr(WORDS).alias("words"))


def segment(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rows (source, id, token_pos, word_pos, word) of texts (source, id, text), in lower case. Null texts have none."""
    runs = texts.select("source", "id", F.posexplode(F.regexp_extract_all(F.lower("text"), F.lit(RUN), F.lit(0))).alias("token_pos", "run"))
    words = words_of_runs(runs.select("run").distinct(), dictionary)
    return runs.join(words, "run").select("source", "id", "token_pos", F.posexplode("words").alias("word_pos", "word"))


def segment_keywords(pages: DataFrame, spu: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Search phrases (list pages) and product-family names cut into dictionary words."""
    phrases = pages.where((F.col("page_id") == "good_list") & F.col("item").isNotNull()).select(
        F.lit("search").alias("source"), F.col("log_id").alias("id"), F.col("item").alias("text")
    )
    names = spu.select(F.lit("product").alias("source"), F.col("id"), F.col("spu_name").alias("text"))
    return segment(phrases.unionByName(names), dictionary)
