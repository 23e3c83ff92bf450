"""Exact, seeded, partition-independent splits and samples.

Every key gets a 64-bit hash of (seed, salt, key); the k keys with the smallest
(hash, key) are selected. The k-th smallest is found without sorting the table:
a histogram of the top 16 hash bits (at most 65,536 counts) locates the bucket
holding the boundary, and only that bucket (about n / 65,536 keys) is ordered.
The result depends only on the seed and the keys, never on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayflow.functions.hashing import seeded_hash
from assayflow.session import cut_lineage

_BUCKET_SHIFT = 48


def flag_smallest(keys: DataFrame, key_cols: list[str], k, seed: int, salt: str, flag: str) -> DataFrame:
    """Add boolean ``flag`` to distinct ``keys``: true for the k smallest hashes.

    ``k`` is a number, or a function of the number of keys (counted from the
    bucket histogram, so the keys are read once more only to find the boundary).
    The hashed keys are checkpointed first, so the histogram, the boundary and
    the final projection read them from storage instead of recomputing them.
    """
    h = seeded_hash(seed, salt, *key_cols)
    key = F.struct(*[F.col(c) for c in key_cols])
    hashed = cut_lineage(keys.select(*key_cols, h.alias("_h"), F.shiftright(h, _BUCKET_SHIFT).alias("_b")))
    counts = sorted((r["_b"], r["n"]) for r in hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(n for _, n in counts)
    k = k(total) if callable(k) else k
    if k <= 0:
        return hashed.select(*key_cols, F.lit(False).alias(flag))
    if k >= total:
        return hashed.select(*key_cols, F.lit(True).alias(flag))
    seen = 0
    for bucket, n in counts:
        if seen + n >= k:
            break
        seen += n
    rank_in_bucket = k - seen
    boundary = (
        hashed.where(F.col("_b") == bucket)
        .select("_h", key.alias("_k"))
        .orderBy("_h", "_k")
        .offset(rank_in_bucket - 1)
        .limit(1)
        .first()
    )
    bh, bk = boundary["_h"], boundary["_k"]
    bk_lit = F.struct(*[F.lit(bk[c]).alias(c) for c in key_cols])
    selected = (F.col("_b") < bucket) | (
        (F.col("_b") == bucket)
        & ((F.col("_h") < F.lit(bh)) | ((F.col("_h") == F.lit(bh)) & (key <= bk_lit)))
    )
    return hashed.select(*key_cols, selected.alias(flag))


def share_of(share: float):
    """k = ceil(share x n), robust to float noise."""
    return lambda n: math.ceil(round(share * n, 9))


def group_split(collapsed: DataFrame, share: float = 0.10, seed: int = 42, group: str = "LigandID") -> DataFrame:
    """Hold out exactly ceil(share * molecules) whole molecules as 'test'."""
    groups = collapsed.select(group).distinct()
    flagged = flag_smallest(groups, [group], share_of(share), seed, "group_split", "_test")
    return collapsed.join(flagged, group).withColumn(
        "split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_test")


def stage_validation_split(train: DataFrame, share: float = 0.15, seed: int = 42) -> DataFrame:
    """Roles for boosted learners: ceil(share*n) molecules valid in Stage A,
    ceil(share*m) collapsed rows valid in Stage B (regardless of molecule)."""
    mols = train.select("LigandID").distinct()
    a = flag_smallest(mols, ["LigandID"], share_of(share), seed, "stage_a_valid", "_va")
    rows = train.select("ligand_smiles", "site_sequence")
    b = flag_smallest(rows, ["ligand_smiles", "site_sequence"], share_of(share), seed, "stage_b_valid", "_vb")

    def role(c: str) -> Column:
        return F.when(F.col(c), F.lit("valid")).otherwise(F.lit("fit"))

    return (
        train.join(a, "LigandID").join(b, ["ligand_smiles", "site_sequence"])
        .withColumn("stage_a_role", role("_va"))
        .withColumn("stage_b_role", role("_vb"))
        .drop("_va", "_vb")
    )


def prefix_split(keys: DataFrame, key_cols: list[str], min_fit: int, share: float, seed: int, salt: str) -> DataFrame:
    """The first int(max(min_fit, share*n)) keys of a seeded shuffle are 'fit', the rest 'valid'."""

    def n_fit(n: int) -> int:
        k = int(max(min_fit, share * n))
        if n - k <= 0:
            raise ValueError(f"validation set would be empty: {n} rows, {k} to fit")
        return k

    flagged = flag_smallest(keys, key_cols, n_fit, seed, salt, "_fit")
    return flagged.withColumn("role", F.when(F.col("_fit"), F.lit("fit")).otherwise(F.lit("valid"))).drop("_fit")


def mlp_validation_split(train: DataFrame, seed: int = 42) -> DataFrame:
    """Neural learner roles: stage A over training molecules (row_key LigandID),
    stage B over training collapsed rows (row_key 'SMILES sequence')."""
    a = prefix_split(train.select("LigandID").distinct(), ["LigandID"], 5, 0.85, seed, "mlp_a")
    b_keys = train.select("ligand_smiles", "site_sequence")
    b = prefix_split(b_keys, ["ligand_smiles", "site_sequence"], 20, 0.85, seed, "mlp_b")
    return a.select(F.lit("A").alias("stage"), F.col("LigandID").alias("row_key"), "role").unionByName(
        b.select(F.lit("B").alias("stage"), row_key_b().alias("row_key"), "role")
    )


def row_key_b() -> Column:
    return F.concat_ws(" ", "ligand_smiles", "site_sequence")


def sample_rows(rows: DataFrame, size: int = 400, seed: int = 42) -> DataFrame:
    """Exactly min(size, n) rows without replacement.

    Re-sent copies share a measurement_id and are identical, so numbering the
    copies within an id makes every row distinct; the top ``size`` rows by hash
    are a bounded top-k kept per task, then merged.
    """
    copies = Window.partitionBy("measurement_id").orderBy("measurement_id")
    numbered = rows.withColumn("_copy", F.row_number().over(copies))
    h = seeded_hash(seed, "sample", "measurement_id", "_copy")
    return numbered.withColumn("_h", h).orderBy("_h", "measurement_id", "_copy").limit(size).drop("_h", "_copy")
