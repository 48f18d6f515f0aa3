"""Quality rules: how far a document's characters and common words are from its language's.

A document has two histograms: its characters by class, and its most common function words
against all others. The reference of a language is the mean over its own documents that pass
the base rules. The Jensen-Shannon distance of a document from its reference decides, if the
document is long enough for the histogram to mean anything.

Everything is built from columns: one pass over the texts gives counts, and a few numbers per
document are all that moves. Null texts have no words and fail the base rules. Documents without
a language, and languages without a list of common words, are judged by characters alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import SPACES, bind, words
from .scratch import id_side, stored, unused_name

#: Base rules: fewest words, and the most words in repeated windows, in percent.
FEWEST_WORDS, MOST_REPEATED = 50, 50
WINDOW = 3
#: Greatest distance of the characters from the language's reference; and the distances of both
#: histograms that together are too far. They count from these lengths.
MOST_DISTANCE, BOTH_DISTANCES = 0.2, (0.13, 0.22)
LEAST_CHARACTERS, LEAST_WORDS = 200, 100

#: Character classes as regular expressions; all other characters form a class of their own.
CLASSES = {"capitals": r"\p{Lu}", "letters": r"\p{L}&&[^\p{Lu}]", "spaces": r"\s", "stops": r".,;:!?'\"()\-", "digits": r"\p{Nd}"}
SYMBOLS = "#*$%&|<>"

#: The most common words of each language, in order of frequency.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}


def repeated_words(found: Column) -> Column:
    """How many words lie in windows of three words that the text has twice or more.

    The windows' hashes are sorted with their places, so that equal windows become neighbours.
    """
    count = F.size(found) - (WINDOW - 1)

    def hashed(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
        )

    def covered(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes)))
        placed = F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long")))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

        def repeats(order: Column) -> Column:
            def same(x: Column, other: Column) -> Column:
                mine = F.get(hashes, x.bitwiseAND(mask).cast("int"))
                return F.coalesce(mine == F.get(hashes, other.bitwiseAND(mask).cast("int")), F.lit(False))

            return F.filter(order, lambda x, k: same(x, F.get(order, k - 1)) | same(x, F.get(order, k + 1)))

        places = bind(F.sort_array(placed), lambda order: F.sort_array(F.transform(repeats(order), lambda x: x.bitwiseAND(mask))))
        return bind(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda x, k: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW).cast("long")))),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        )

    return F.when(count < 2, F.lit(0).cast("long")).otherwise(bind(hashed(found), covered))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(rf"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def characters(text: Column, inside: str) -> Column:
    """How many characters of the text belong to a class."""
    return F.length(F.regexp_replace(text, f"[^{inside}]+" if "&&" not in inside else f"[^[{inside}]]+", ""))


def word_histogram(found: Column, lang: Column) -> Column:
    """Counts of the language's common words and of all others; null for other languages."""

    def counts(common: list[str]) -> Column:
        listed = F.array(*map(F.lit, common))
        hits = F.filter(F.transform(found, F.lower), lambda w: F.array_contains(listed, w))
        each = bind(hits, lambda h: F.transform(listed, lambda c: F.size(F.filter(h, lambda w: w == c))))
        return bind(each, lambda e: F.concat(e, F.array(F.size(found) - F.aggregate(e, F.lit(0), lambda a, x: a + x))))

    out = F.lit(None).cast("array<int>")
    for name, common in COMMON_WORDS.items():
        out = F.when(lang == name, counts(common)).otherwise(out)
    return out


def shares(counts: Column) -> Column:
    """A histogram's parts as shares of its sum."""
    return bind(F.aggregate(counts, F.lit(0), lambda a, x: a + x), lambda total: F.transform(counts, lambda x: x / F.greatest(total, F.lit(1))))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, from 0 to 1; null if one is missing."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x) / 2, F.lit(0.0)))


def text_features(docs: DataFrame) -> DataFrame:
    """One row per document with the counts that the rules need."""
    text = F.coalesce(F.col("text"), F.lit(""))
    classes = [characters(text, inside) for inside in CLASSES.values()]

    def features(w: Column) -> Column:
        known = F.array(*classes)
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
            word_histogram(w, F.col("lang")).alias("word_counts"),
            bind(known, lambda k: F.concat(k, F.array(F.length(text) - F.aggregate(k, F.lit(0), lambda a, x: a + x)))).alias("char_counts"),
        )

    return docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("row_key"),
        "lang",
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        bind(words(F.col("text")), features).alias("f"),
    ).select("doc_id", "row_key", "lang", "n_symbols", "n_dup_lines", "f.*")


def base_failed() -> Column:
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, counts..., char_distance, word_distance, base_failed, kept, row_key), one for each document."""
    rows = stored(text_features(docs), "text-features").withColumn("base_failed", base_failed())
    rows = rows.withColumns({"char_shares": shares(F.col("char_counts")), "word_shares": shares(F.col("word_counts"))})
    parts = len(CLASSES) + 1

    def mean(column: str, size: int) -> Column:
        return F.array(*[F.avg(F.get(column, F.lit(i))) for i in range(size)])

    references = rows.where("NOT base_failed").groupBy("lang").agg(
        mean("char_shares", parts).alias("char_reference"),
        mean("word_shares", max(map(len, COMMON_WORDS.values())) + 1).alias("word_reference"),
    )
    judged = rows.join(references.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumns(
        {
            "char_distance": distance(F.col("char_shares"), F.col("char_reference")),
            "word_distance": distance(F.col("word_shares"), F.col("word_reference")),
        }
    )
    characters_far, both_far = F.col("char_distance") > MOST_DISTANCE, F.lit(True)
    for column, most in zip(("char_distance", "word_distance"), BOTH_DISTANCES, strict=True):
        both_far &= F.col(column) > most
    far = ((F.col("word_chars") >= LEAST_CHARACTERS) & characters_far) | ((F.col("n_words") >= LEAST_WORDS) & both_far)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "char_distance", "word_distance",
        "base_failed", (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"), "row_key",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    key = unused_name(docs, "row_key")
    failed = stored(judge_quality(docs).where("NOT kept").select(F.col("row_key").alias(key)).distinct(), "failed")
    return docs.join(id_side(failed), F.xxhash64("doc_id", "text") == F.col(key), "left_anti")
