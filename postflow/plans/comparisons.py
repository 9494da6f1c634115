"""Questions about whole tables of posts: trends, keys, near-equal titles, weighted samples and overlaps."""

from __future__ import annotations

from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.operators.titles import near_equal_sets
from postflow.plans.cleaning import stream_records
from postflow.plans.history import serving_versions
from postflow.schema import BATCH_LAYOUT, PLACEHOLDERS
from postflow.session import store
from postflow.sources.tables import read_table


def trend(versions: DataFrame, last: int) -> DataFrame:
    """Per version from 1 to ``last`` and category: posts and followers, and how much each changed since the version before.

    ``versions`` has every row once, with the versions ``since`` and ``until`` that
    it stands for. A row counts up where it begins and back down where it ends, so
    each is read once however many versions hold it.
    """
    ends = F.array(F.struct(F.col("since").alias("version"), F.lit(1).alias("n")), F.struct(F.col("until").alias("version"), F.lit(-1).alias("n")))
    steps = versions.select("category", F.coalesce(F.col("follower_count").cast("long"), F.lit(0)).alias("f"), F.explode(ends).alias("e"))
    changes = steps.filter("e.version IS NOT NULL").groupBy("category", "e.version").agg(F.sum("e.n").alias("posts"), F.sum(F.col("f") * F.col("e.n")).alias("followers"))
    of = Window.partitionBy("category").orderBy("version")
    totals = changes.select(
        "category", "version", *[F.struct(F.col(c).alias("change"), F.sum(c).over(of).alias("total")).alias(c) for c in ("posts", "followers")],
        F.lead("version", 1, last + 1).over(of).alias("next"),
    )
    # Between two changes a category stays as it is; one that is gone is listed only in the version that lost it.
    held = F.sequence("version", F.when(F.col("posts.total") > 0, F.col("next") - 1).otherwise(F.col("version")))
    listed = totals.select("category", "posts", "followers", F.col("version").alias("at"), F.explode(held).alias("version"))
    change = lambda c: F.when(F.col("at") == F.col("version"), F.col(f"{c}.change")).otherwise(0).cast("long").alias(f"{c}_change")
    return listed.filter("version > 0").select(
        "version", "category", F.col("posts.total").alias("posts"), change("posts"), F.col("followers.total").alias("followers"), change("followers")
    )


def category_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each category grows or shrinks from one refresh of the serving table to the next."""
    objects = read_table(spark, sf_dir, "landed_objects")
    versions, _ = store(serving_versions(read_table(spark, sf_dir, "pin_serving"), objects), "serving-versions")
    refreshes = objects.select(F.to_date(F.timestamp_seconds(F.floor(F.unix_seconds("last_modified") / 86400) * 86400))).distinct().count()
    return trend(versions, refreshes)


def _add_hash(hashes: str, total: Column, column: Column) -> Column:
    return total.bitwiseXOR(F.get(hashes, column))


def repeated_sets(rows: DataFrame, sets: list[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """The sets of columns in which any two rows agree, NULL being equal to NULL; all sets are counted in one pass."""
    # Hashes pass over NULLs, so whether a value is one is hashed too. Two hashes of each value make 128 bits,
    # and those of a set are those of its columns combined.
    hashes = [F.array(*[F.xxhash64(F.lit(f"{salt}{i}"), F.col(c).isNull(), F.col(c)) for i, c in enumerate(rows.columns)]) for salt in "ab"]
    numbers = F.from_json(F.lit(str([[rows.columns.index(c) for c in s] for s in sets])), "array<array<int>>")
    each = rows.select(hashes[0].alias("a"), hashes[1].alias("b")).select("a", "b", F.posexplode(numbers).alias("set", "members"))
    combined = [F.aggregate("members", F.lit(0).cast("long"), partial(_add_hash, h)).alias(h) for h in ("a", "b")]
    found = each.select("set", *combined).groupBy("set", "a", "b").count().filter("count > 1").select("set").distinct()
    return {sets[r[0]] for r in found.collect()}


def candidate_keys(rows: DataFrame, columns: tuple[str, ...], sample_rows: int = 100_000) -> DataFrame:
    """Every smallest set of columns in which no two rows agree: ``key_columns, columns, has_null``.

    The search goes up from single columns and down from all of them at once. What
    contains a key is passed over, and so is every part of a set that repeats its
    values. Most sets do so even in a sample, which rules them out for good; only the
    others are checked on all rows. ``sample_rows`` bounds the sample's size and
    doesn't change the result. A table that holds a row twice has no key.
    """
    spark = rows.sparkSession
    rows, _ = store(rows.select(*columns), "key-search")
    total = rows.count()
    sample = rows.sample(min(1.0, sample_rows / max(total, 1)), seed=1)
    nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    keys: list[tuple[str, ...]] = []
    repeated: list[tuple[str, ...]] = []
    unique: set[tuple[str, ...]] = set()

    def open_sets(size: int) -> list[tuple[str, ...]]:
        sets = (s for s in combinations(columns, size) if s not in unique)
        return [s for s in sets if not any(set(k) <= set(s) for k in keys) and not any(set(s) <= set(r) for r in repeated)]

    for size in range(1, len(columns) + 1):
        far = len(columns) + 1 - size
        sets = open_sets(size) + (open_sets(far) if far > size else [])
        for part in (sample, rows):
            out = repeated_sets(part, sets) if sets else set()
            repeated += out
            sets = [s for s in sets if s not in out]
        unique.update(sets)
        keys += [s for s in unique if len(s) == size and not any(set(k) < set(s) for k in keys)]
    found = [(",".join(k), len(k), any(nulls[c] for c in k)) for k in keys]
    return spark.createDataFrame(found, "key_columns string, columns int, has_null boolean")


def serving_candidate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sets of columns that could be the serving table's primary key."""
    return candidate_keys(read_table(spark, sf_dir, "pin_serving"), BATCH_LAYOUT)


def near_equal_titles(spark: SparkSession, sf_dir: str, least: float = 0.75) -> DataFrame:
    """Pairs of post titles that share at least ``least`` of their words."""
    titles = read_table(spark, sf_dir, "pin_rows").filter(F.col("title") != PLACEHOLDERS["title"]).select("title").distinct()
    words = F.array_distinct(F.filter(F.split(F.lower("title"), "[ \\t\\n\\r]"), lambda w: w != ""))
    found = near_equal_sets(titles.select("title", words.alias("words")), "title", "words", least)
    return found.select(F.col("a").alias("title_a"), F.col("b").alias("title_b"), "similarity")


def weighted_sample(posts: DataFrame, k: int, seed: int) -> DataFrame:
    """``k`` posts of each category, drawn without replacement by follower count: ``category, rank, unique_id, follower_count``.

    Each post has a random number that depends on its id and the seed alone, and
    the smallest scores are drawn. So any part of the table can be sampled by
    itself and merged, which Spark does before it shuffles.
    """
    usable = posts.filter("category IS NOT NULL AND unique_id IS NOT NULL AND follower_count > 0")
    once = usable.groupBy("category", "unique_id").agg(F.max("follower_count").alias("follower_count"))
    digits = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), "unique_id").cast("binary")), 1, 13)
    uniform = (F.conv(digits, 16, 10).cast("double") + 1) / 16.0**13
    scored = once.withColumn("score", -F.ln(uniform) / F.col("follower_count"))
    rank = F.row_number().over(Window.partitionBy("category").orderBy("score", "unique_id"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k).select("category", "rank", "unique_id", "follower_count")


def weighted_post_sample(spark: SparkSession, sf_dir: str, k: int = 10, seed: int = 100) -> DataFrame:
    """Draw posts of every category for review, those with more followers more likely."""
    return weighted_sample(read_table(spark, sf_dir, "pin_serving"), k, seed)


SKETCH_BITS = 15
"""A theta sketch keeps up to 2 to that power values; its estimates are off by about 0.6 % of the union."""


def overlap(sides: dict[str, DataFrame], value: str) -> DataFrame:
    """How many distinct values lie in each combination of the given tables, estimated from one small sketch per table.

    Columns are named for the tables, true where the values are in them. NULL and
    '' don't count.
    """
    sketches = None
    for name, rows in sides.items():
        sketch = rows.filter(F.col(value) != "").agg(F.theta_sketch_agg(value, SKETCH_BITS).alias(name))
        sketches = sketch if sketches is None else sketches.join(F.broadcast(sketch))
    sketches, _ = store(sketches, "sketches")
    groups = []
    for size in range(1, len(sides) + 1):
        for inside in combinations(sides, size):
            kept = F.col(inside[0])
            for name in inside[1:]:
                kept = F.theta_intersection(kept, name)
            for name in sides:
                if name not in inside:
                    kept = F.theta_difference(kept, name)
            groups.append(F.struct(*[F.lit(n in inside).alias(n) for n in sides], F.theta_sketch_estimate(kept).cast("double").alias("estimate")))
    return sketches.select(F.explode(F.array(*groups)).alias("g")).select("g.*")


def post_overlap_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many posts the source table, the topic and the serving table share, and how many only one or two hold."""
    sides = {
        "in_source": read_table(spark, sf_dir, "pin_rows"), "in_topic": stream_records(spark, sf_dir),
        "in_serving": read_table(spark, sf_dir, "pin_serving"),
    }
    return overlap(sides, "unique_id").withColumnRenamed("estimate", "posts_estimate")
