"""Products for each user, learned from what all users looked at, marked, carted and ordered.

The counts of (user, product) are factorised: users and products get a few numbers each whose products come
close to them, so that users get what similar ones were interested in.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How much more each kind of behaviour says than a look at the product page.
WEIGHTS = {"view": 1.0, "favor_info": 2.0, "cart_info": 2.0, "order": 4.0}


def numbered(ids: DataFrame, name: str, parts: int = 1024) -> DataFrame:
    """Distinct ids with a whole number each, small enough for 32 bits, without bringing them into one task."""
    dealt = ids.select(name).distinct().withColumn("part", F.pmod(F.xxhash64(name), F.lit(parts)).cast("int"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(name)) - 1
    return dealt.select(name, (place * parts + F.col("part")).cast("int").alias(f"{name}_number"))


def sku_recommendations(behaviour: DataFrame, skus: DataFrame, count: int = 10, seed: int = 1) -> DataFrame:
    """Rows (user_id, rank, sku_id, score): `count` products for each user, the best first.

    `behaviour` has user_id, sku_id and kind, one of `WEIGHTS`; `skus` has id. Rows without a user and those of unknown products
    don't count. Products that nobody was interested in are never recommended.
    """
    weight = F.create_map(*[F.lit(x) for pair in WEIGHTS.items() for x in pair])[F.col("kind")]
    known = behaviour.where("user_id IS NOT NULL").join(skus.select(F.col("id").alias("sku_id")).distinct(), "sku_id", "left_semi")
    pairs = known.groupBy("user_id", "sku_id").agg(F.sum(weight).alias("weight"))
    users, products = numbered(pairs, "user_id"), numbered(pairs, "sku_id")
    rated = pairs.join(users, "user_id").join(products, "sku_id").select("user_id_number", "sku_id_number", "weight")
    if rated.isEmpty():
        return pairs.sparkSession.createDataFrame([], "user_id bigint, rank int, sku_id bigint, score double")
    model = ALS(
        userCol="user_id_number", itemCol="sku_id_number", ratingCol="weight", implicitPrefs=True, rank=8, alpha=5.0, regParam=0.5, maxIter=8, seed=seed
    ).fit(rated)
    lists = model.recommendForAllUsers(count).select("user_id_number", F.posexplode("recommendations").alias("place", "item"))
    return lists.join(users, "user_id_number").join(products, F.col("item.sku_id_number") == products["sku_id_number"]).select(
        "user_id", (F.col("place") + 1).cast("int").alias("rank"), "sku_id", F.col("item.rating").cast("double").alias("score")
    )
