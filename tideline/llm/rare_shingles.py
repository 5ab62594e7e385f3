"""Rebucket sets that collide in LSH buckets but fall below the similarity threshold, such as templated pages.

With shingles in a global order, rarest first, two sets have no overlap before their first common shingle. A shingle's
position in a set therefore bounds the overlap of every pair that first matches on it. These are the prefix and position
filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Neither has false negatives.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.joins import skew_join
from tideline.sources.staging import stage


def rare_shingle_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (`node`, `size`, `bucket`, `leader`) such that any two `sets` meeting `threshold` share a bucket.

    `sets` has one row per `node` with its `shingles`. Each bucket's leader is its smallest set: for templated pages,
    this has the least unique text and is therefore the most similar to the others.
    """
    members = stage(_compute_prefix_shingles(sets, threshold))
    size_bounds = members.groupBy("bucket").agg(
        F.min(F.struct("size", "node")).alias("smallest"),
        F.max("largest_partner").alias("largest_wanted"),
    )
    members = skew_join(members, size_bounds, ["bucket"])
    members = members.where(
        "largest_partner >= smallest.size AND size <= largest_wanted"
    )
    return stage(
        members.selectExpr("node", "size", "bucket", "smallest.node AS leader")
    )


def _compute_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix shingles. `largest_partner` bounds the size of a similar set first matching there."""
    shingles = sets.select(
        "node",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("bucket"),
    )
    shared_shingles = stage(
        shingles.groupBy("bucket")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    freq_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    ranked = skew_join(shingles, shared_shingles, ["bucket"]).withColumn(
        "overlap", F.row_number().over(freq_window)
    )
    numerator, denominator = threshold.as_integer_ratio()
    return ranked.where(f"overlap * {denominator}L >= size * {numerator}").selectExpr(
        "node",
        "size",
        "bucket",
        f"overlap * {numerator + denominator}L div {numerator} - size AS largest_partner",
    )
