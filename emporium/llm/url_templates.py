"""Judging urls by rules and by a tree of path templates.

Each host has a tree of path segments. Numbers become a sign for any number at once. Then,
level by level, branches merge into a wildcard if they say nothing that their siblings don't: neither a branch as a
whole nor anything below it has a labelled share of bad pages that differs from that of the same place under all siblings.
What remains are templates. A template is blocked if its share of bad pages exceeds a limit. The share is smoothed towards
that of the template above it, and a host's towards the share over all labels, so that a few labels free or block
no section by themselves. A rule that fits a url overrides its template.

Urls without `://`, and null urls, have an empty host and path; they share one template. Repeated
rows are judged alike, an empty table gives an empty result, and no column but those asked for is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import lower_ascii
from .scratch import stored

#: Path segments with a branch of their own; what lies deeper counts as one segment.
LEVELS = 4
#: A segment can only stay as it is if it has so many urls, however many its parent has.
LEAST_URLS = 20
#: Standard errors by which a branch's share of bad pages must differ from its siblings'.
DIFFERS = 3.0
#: Labels that the share above counts for in each branch and template, and the limit.
PRIOR_LABELS, MOST_BAD = 10.0, 0.5

ANY = "*"
URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"

#: (host, start of path, verdict); a rule fits its host and all subdomains.
Rules = Sequence[tuple[str, str, str]]


def host_of(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def match_rules(host: Column, path: Column, rules: Rules) -> Column:
    """A struct (rule, verdict) of the longest rule that fits; null if none does."""
    found = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for h, p, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def path_shape(path: Column) -> Column:
    """The path's segments, with every number as 0 and everything below the last level in one."""
    return F.split(F.regexp_replace(F.regexp_replace(path, "^/", ""), "[0-9]+", "0"), "/", LEVELS)


COUNTS = ("n", "labelled", "bad")


def smoothed(bad: Column, labelled: Column, above: Column) -> Column:
    return (bad + PRIOR_LABELS * above) / (labelled + PRIOR_LABELS)


def telling_branches(tree: DataFrame, level: int) -> DataFrame:
    """The (template, segment) that differ from their siblings, as a whole or in some place below."""
    below = F.transform(F.sequence(F.lit(0), F.size("shape") - level - 1), lambda size: F.slice("shape", level + 2, size))
    places = (
        tree.where(F.size("shape") > level)
        .select("template", "segment", F.explode(below).alias("below"), *COUNTS)
        .groupBy("template", "segment", "below")
        .agg(*[F.sum(c).alias(c) for c in COUNTS])
        .where("labelled > 0")
    )
    siblings = places.groupBy("template", "below").agg((F.sum("bad") / F.sum("labelled")).alias("usual"))
    share = smoothed(F.col("bad"), F.col("labelled"), F.col("usual"))
    error = F.sqrt(share * (1 - share) / (F.col("labelled") + PRIOR_LABELS))
    return (
        places.where(F.col("n") >= LEAST_URLS)
        .join(siblings, ["template", "below"])
        .where(F.abs(share - F.col("usual")) > DIFFERS * error)
        .select("template", "segment")
        .distinct()
    )


def template_tree(shapes: DataFrame) -> DataFrame:
    """The template of each (host, shape) and its share of bad pages, from rows that also have n, labelled and bad counts."""
    overall = shapes.agg(F.coalesce(F.sum("bad") / F.sum("labelled"), F.lit(0.0)).alias("bad_share"))
    tree = with_shares(shapes.withColumn("template", F.array("host")).join(F.broadcast(overall)), F.lit(True))  # overall is one row
    for level in range(LEVELS):
        tree = tree.withColumn("segment", F.get("shape", F.lit(level)))
        named = telling_branches(tree, level).withColumn("name", F.col("segment"))
        step = F.when(F.col("segment").isNull(), F.array().cast("array<string>")).otherwise(F.array(F.coalesce("name", F.lit(ANY))))
        merged = tree.join(named, ["template", "segment"], "left").withColumn("template", F.concat("template", step)).drop("segment", "name")
        tree = with_shares(merged, F.size("shape") >= level)  # paths that ended before have their share
    return tree


def with_shares(tree: DataFrame, changed: Column) -> DataFrame:
    """The rows with their template's share of bad pages, smoothed towards the share that they had."""
    tree = stored(tree, "url-tree")
    totals = tree.groupBy("template").agg(F.sum("bad").alias("all_bad"), F.sum("labelled").alias("all_labelled"))
    share = smoothed(F.col("all_bad"), F.col("all_labelled"), F.col("bad_share"))
    return tree.join(totals, "template").withColumn("bad_share", F.when(changed, share).otherwise(F.col("bad_share"))).drop("all_bad", "all_labelled")


def judge_urls(pages: DataFrame, rules: Rules, *, keep: Sequence[str] = ("page_id",), bad: str = "bad") -> DataFrame:
    """Rows (keep..., host, path, rule, template, bad_share, verdict), one for each row of pages.

    pages has a column url, and bad: true or false where the page is labelled, else null.
    """
    urls = pages.select(*keep, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col(bad).alias("_bad"))
    urls = urls.withColumn("shape", path_shape(F.col("path")))
    shapes = stored(
        urls.groupBy("host", "shape").agg(
            F.count("*").alias("n"), F.count("_bad").alias("labelled"), F.sum(F.coalesce(F.col("_bad").cast("long"), F.lit(0))).alias("bad")
        ),
        "url-shapes",
    )
    judged = template_tree(shapes).select("host", "shape", "template", "bad_share")
    return (
        urls.join(judged, ["host", "shape"], "left")
        .withColumn("match", match_rules(F.col("host"), F.col("path"), rules))
        .select(
            *keep,
            "host",
            "path",
            F.col("match.rule").alias("rule"),
            F.array_join("template", "/").alias("template"),
            "bad_share",
            F.coalesce("match.verdict", F.when(F.col("bad_share") > MOST_BAD, "block").otherwise("allow")).alias("verdict"),
        )
    )
