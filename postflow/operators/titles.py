"""Texts with nearly the same words, found without comparing all with all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def near_equal_sets(rows: DataFrame, key: str, words: str, least: float) -> DataFrame:
    """``a, b, similarity`` for every two keys whose sets of words are alike; ``a`` is the smaller.

    The similarity is the number of shared words over that of all words in either,
    and at least ``least``. Keys are distinct; empty sets match nothing.

    Two sets of given sizes that are so alike share a known number of words. So if
    each is sorted from rare to frequent words, they must meet within their first
    few. Sets meet by such a word and both sizes: rare words bring few together,
    and the sizes split the frequent ones. Keys with equal sets are one until the end.
    """
    sets = rows.select(F.col(key).alias("key"), F.array_sort(words).alias("set")).filter(F.size("set") > 0)
    distinct = sets.select("set").distinct()
    each = distinct.select("set", F.explode("set").alias("word"))
    counts = each.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    in_order = each.join(counts, "word").groupBy("set").agg(F.array_sort(F.collect_list(F.struct("n", "word")))["word"].alias("ordered"))

    own = F.size("ordered")
    others = F.sequence(F.ceil(own * least - 1e-9).cast("int"), F.floor(own / least + 1e-9).cast("int"))
    sized = in_order.select("set", "ordered", own.alias("own"), F.explode(others).alias("other"))
    shared = F.ceil((F.col("own") + F.col("other")) * least / (1 + least) - 1e-9).cast("int")
    meeting = F.explode(F.slice("ordered", F.lit(1), F.col("own") - F.col("shared") + 1))
    sized = sized.withColumn("shared", shared).select("set", "ordered", "own", "other", "shared", meeting.alias("word"))

    x, y = sized.filter("own <= other").alias("x"), sized.filter("own >= other").alias("y")
    met = x.join(y, F.expr("x.word = y.word AND x.own = y.other AND x.other = y.own AND (x.own < y.own OR x.set < y.set)"))
    common = F.array_intersect("x.ordered", "y.ordered")
    # Only at the first word that they share, so that each pair comes once.
    alike = met.withColumn("common", common).filter(F.expr("common[0] = x.word AND size(common) >= x.shared"))
    similarity = F.size("common") / (F.col("x.own") + F.col("y.own") - F.size("common"))
    near = alike.select(F.col("x.set").alias("set"), F.col("y.set").alias("other_set"), similarity.alias("similarity"))

    named = sets.select(F.col("key").alias("other_key"), F.col("set").alias("other_set"))
    pairs = near.join(sets, "set").join(named, "other_set").select("key", "other_key", "similarity")
    equal = sets.join(named.withColumnRenamed("other_set", "set"), "set").filter("key < other_key").select("key", "other_key", F.lit(1.0).alias("similarity"))
    return pairs.unionByName(equal).select(F.least("key", "other_key").alias("a"), F.greatest("key", "other_key").alias("b"), "similarity")
