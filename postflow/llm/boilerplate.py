"""Removal of lines that many sites share, by the number of distinct sites that each line is on.

Every line's sites are gathered in a HyperLogLog sketch, a few bytes that tasks
merge by aggregation however common the line is. Where the estimate is so close
to the threshold that the sketch's error could decide, the sites are counted
exactly. A shared line stays where it is first found and goes everywhere else, so
no wording is lost, even of documents that are copied whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.session import store

SKETCH_BITS = 12
ERROR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
"""Four standard errors of a sketch, as a share of the count."""

LINE = ("h", "g")
"""A line is known by two hashes, 96 bits together."""


def _lines(docs: DataFrame, key: str, text: str, site: str) -> DataFrame:
    """One small row per line that isn't blank: its document, place, site and hashes."""
    rows = docs.select(
        F.col(f"`{key}`").alias("k"), F.xxhash64(F.col(f"`{text}`")).alias("t"), F.col(f"`{site}`").cast("string").alias("site"),
        F.posexplode(F.split(F.col(f"`{text}`"), "\n")).alias("at", "line"),
    )
    line = F.trim(F.regexp_replace("line", r"[\s]+", " "))
    rows = rows.select("k", "t", "site", "at", line.alias("line"))
    return rows.filter("line != ''").select("k", "t", "site", "at", F.xxhash64("line").alias("h"), F.hash("line").alias("g"))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The hashes of lines on at least ``min_sites`` sites, and where each stands first (``first``: document, text, place)."""
    spread = lines.groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min(F.struct(F.col("k").isNull(), "k", "t", "at")).alias("first"),
    )
    spread = store(spread.filter((F.col("n") >= min_sites) & (F.col("sites") >= min_sites * (1 - ERROR) - 1)), "line-spread")[0]
    near = F.col("sites") <= min_sites * (1 + ERROR) + 1
    exact = (
        lines.join(spread.filter(near).select(*LINE), list(LINE), "left_semi").select(*LINE, "site").distinct()
        .groupBy(*LINE).agg(F.count("site").alias("exact")).filter(F.col("exact") >= min_sites)
    )
    return spread.filter(~near).unionByName(spread.filter(near).join(exact.drop("exact"), list(LINE), "left_semi")).select(*LINE, "first")


def without(lines: Column, places: Column) -> Column:
    """An array of lines without those at the given places (ascending, from 0)."""
    ends = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
    kept = F.transform(
        F.sequence(F.lit(1), F.size(ends) - 1),
        lambda i: F.slice(lines, F.get(ends, i - 1) + 2, F.get(ends, i) - F.get(ends, i - 1) - 1),
    )
    return F.flatten(kept)


def remove_boilerplate(
    docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source", min_sites: int = 5, removed: str | None = None,
) -> DataFrame:
    """``docs`` with lines that stand on ``min_sites`` sites or more removed from all but the first document that has them.

    Lines are compared without outer and repeated white space, however short they
    are; blank ones are left alone. "First" goes by the smallest ``key``, a NULL one last. A document that is left without lines stays, with
    an empty text. NULL and empty texts stay as they are; rows equal in key and
    text are treated alike; a NULL site is no site. With ``removed``, a column
    of that name says how many lines went; it replaces one that ``docs`` has.
    """
    lines = store(_lines(docs, key, text, site), "lines")[0]
    found = lines.join(shared_lines(lines, min_sites), list(LINE))
    here = F.struct(F.col("k").isNull(), "k", "t", "at")
    gone = found.filter(~here.eqNullSafe(F.col("first"))).groupBy("k", "t").agg(F.array_sort(F.collect_set("at")).alias("gone"))
    a, b = docs.alias("a"), gone.alias("b")
    joined = a.join(b, F.col(f"a.`{key}`").eqNullSafe(F.col("b.k")) & (F.xxhash64(F.col(f"a.`{text}`")) == F.col("b.t")), "left")
    body, places = F.col(f"a.`{text}`"), F.col("b.gone")
    rest = F.when(places.isNull(), body).otherwise(F.array_join(without(F.split(body, "\n"), places), "\n"))
    columns = [rest.alias(c) if c == text else F.col(f"a.`{c}`") for c in docs.columns if c != removed]
    if removed:
        columns.append(F.coalesce(F.size(places), F.lit(0)).alias(removed))
    return joined.select(*columns)
