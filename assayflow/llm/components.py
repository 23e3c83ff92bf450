"""Connected components of a large graph as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.session import cut_lineage


def connected_components(links: DataFrame, together: int = 0) -> DataFrame:
    """``node`` and ``root``, the smallest node that links (``a``, ``b``) reach, for every linked node.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. The number of links never grows,
    and each step halves long chains. Links are written to the shared checkpoint folder
    after every round. Nodes without a link to another node are left out. Up to
    ``together`` distinct links are kept in one partition, where the rounds need no shuffle.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, mark = _settled(edges)
    gather = (lambda df: df.coalesce(1)) if mark[0] <= together else (lambda df: df)
    while True:
        both = gather(edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outward = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        smallest = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(smallest, "a")
        edges = gather(
            inward.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(smallest.select("a", F.col("m").alias("b")))
        ).distinct()
        edges, new = _settled(edges)
        if new == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = new


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The links, written, and a fingerprint of their set."""
    edges = cut_lineage(edges)
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"), F.sum(F.xxhash64("b", "a") % 1000003).alias("s")).first()
    return edges, tuple(row)
