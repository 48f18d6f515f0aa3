"""Mixing documents from several sources to target weights that change during training.

Every source has a schedule, its weight at equally spaced times of the training. The area below a
schedule is the source's weight in the whole mix, and decides how many words it gives: its target.
A source gives its documents one after the other, in an order drawn from their ids and texts, and
starts again from the first when all are used. The area below the schedule up to some time is the
demand until then, so inverting it gives each document its position, from 0 to 1, in the training.
Sorting by position gives a mix that follows the schedules at any time.

No source is gathered in one task: documents are dealt into buckets, the words of each bucket are
added up first, and running sums start from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .expressions import SPACES, bind
from .scratch import stored

#: Parts into which each source is dealt; a running sum within one is the work of one task.
BUCKETS = 4096

SOURCE = ["no_source", "source_name"]


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(inner == "", F.lit(0)).otherwise(F.size(F.split(inner, f"{SPACES}+"))).cast("long")


def _named(source: Column) -> list[Column]:
    """A source as two columns without nulls, so that rows without a source join each other too."""
    return [source.isNull().alias(SOURCE[0]), F.coalesce(source, F.lit("")).alias(SOURCE[1])]


def repeated_schedules(docs: DataFrame, schedules: list[list[float]]) -> DataFrame:
    """Rows (source, weights): the given schedules, dealt in turn to the sources in code-point order, null last."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row for each source
    given = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    return docs.select("source").distinct().select("source", F.get(given, number % len(schedules)).alias("weights"))


def schedule_areas(weights: Column) -> Column:
    """The area below a schedule up to each of its times, the first being 0. One weight holds all the time."""
    steps = F.size(weights) - 1
    step = lambda i: (F.get(weights, i) + F.get(weights, i + 1)) / (2 * steps)
    total = lambda i: F.aggregate(F.sequence(F.lit(0), i), F.lit(0.0), lambda sum_, j: sum_ + step(j))
    later = F.transform(F.sequence(F.lit(0), steps - 1), total)
    return F.concat(F.array(F.lit(0.0)), F.when(steps == 0, F.array(F.get(weights, F.lit(0)))).otherwise(later))


def time_of(share: Column, weights: Column, areas: Column) -> Column:
    """The time, from 0 to 1, at which this share of a schedule's whole area lies behind."""
    steps = F.size(areas) - 1

    def within(area: Column, i: Column) -> Column:
        first = F.get(weights, i)
        rise = F.coalesce(F.get(weights, i + 1), first) - first
        rest = (area - F.get(areas, i)) * steps
        root = F.sqrt(F.greatest(first * first + 2 * rise * rest, F.lit(0.0)))
        return (i + F.least(F.coalesce(F.try_divide(2 * rest, first + root), F.lit(0.0)), F.lit(1.0))) / steps

    return bind(share * F.element_at(areas, -1), lambda area: bind(
        F.least(F.size(F.filter(areas, lambda a: a <= area)), steps) - 1, lambda i: within(area, i)
    ))


def source_targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """Adds target, the words that each source gives, to rows (source_size, weight), one for each source.

    Targets add up to `share` of all words and are in proportion to the weights, but no source gives more
    than `most` times its words; what it can't give, the others give by their weights. Sources
    without a weight give nothing.
    """
    every = Window.partitionBy(F.lit(0))
    limit = most * F.col("source_size")
    weighed = F.col("weight") > 0
    # Sources reach their limit in this order as the common level of words for a weight of one rises.
    order = every.orderBy(~weighed, F.try_divide(limit.cast("double"), F.col("weight")), *SOURCE)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = F.when(weighed, F.try_divide(left, F.sum(F.when(weighed, F.col("weight"))).over(after)))
    levels = sources.withColumn("level", level).withColumn(
        "level", F.max(F.when(limit >= F.col("level") * F.col("weight"), F.col("level"))).over(every)
    )
    target = F.least(limit.cast("double"), F.col("level") * F.col("weight"))
    return levels.withColumn("target", F.when(weighed, target).otherwise(0.0)).drop("level")


def mix_sources(docs: DataFrame, schedules: DataFrame, share: float = 1.5, most: int = 2, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document, sorted by its first position in the training; documents that aren't used come last.

    `docs` has doc_id, text and source; `schedules` has source and weights, an array without negative numbers.
    Columns: those to keep; size, the document's words; source_size and target, its source's words and
    the words that the mix takes of them; taken, the words it takes of this document; copies, an
    array of (position, words) with one entry for each time that the document is used. The last document
    of a source is cut where the target is reached.

    Null texts and texts without words have size 0 and aren't used. Documents without a source are a source
    of their own. A source without a schedule gives nothing. Equal rows are documents of their own.
    Other columns of `docs` don't matter. Results depend on the rows alone, not on their order.
    """
    place = F.xxhash64("doc_id", "text")
    sized = stored(docs.select(*keep, *_named(F.col("source")), word_count(F.col("text")).alias("size"), place.alias("place")), "sizes")
    sized = sized.withColumn("bucket", F.shiftrightunsigned("place", 52).cast("int"))

    by_source = Window.partitionBy(*SOURCE)
    buckets = sized.groupBy(*SOURCE, "bucket").agg(F.sum("size").alias("bucket_size")).select(
        *SOURCE, "bucket", F.sum("bucket_size").over(by_source).alias("source_size"),
        (F.sum("bucket_size").over(by_source.orderBy("bucket")) - F.col("bucket_size")).alias("before"),
    )
    given = schedules.select(*_named(F.col("source")), "weights", schedule_areas(F.col("weights")).alias("areas"))
    sources = sized.groupBy(*SOURCE).agg(F.sum("size").alias("source_size")).join(given, SOURCE, "left")
    targets = source_targets(sources.withColumn("weight", F.coalesce(F.element_at("areas", -1), F.lit(0.0))), share, most)
    buckets = buckets.join(targets.drop("source_size", "weight"), SOURCE)

    running = Window.partitionBy(*SOURCE, "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("until", F.sum("size").over(running)).join(buckets, [*SOURCE, "bucket"])

    def copy(i: Column) -> Column:
        start = F.col("before") + F.col("until") - F.col("size") + i * F.col("source_size")
        words = F.greatest(F.least(F.col("size"), F.round("target").cast("long") - start), F.lit(0)).cast("long")
        position = F.when(words > 0, time_of(start / F.col("target"), F.col("weights"), F.col("areas")))
        return F.struct(position.alias("position"), words.alias("words"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), copy), lambda c: c["words"] > 0)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda sum_, c: sum_ + c["words"])
    mixed = placed.withColumn("copies", copies).select(*keep, "size", "source_size", "target", taken.alias("taken"), "copies", "place")
    return mixed.orderBy(F.get("copies", F.lit(0))["position"].asc_nulls_last(), "place").drop("place")


def training_order(mixed: DataFrame) -> DataFrame:
    """Each use of a document as a row of its own, with its position and words, in the order of the training."""
    uses = mixed.select(*[c for c in mixed.columns if c != "copies"], F.explode("copies").alias("use"))
    return uses.select("*", "use.position", "use.words").drop("use").orderBy("position")
