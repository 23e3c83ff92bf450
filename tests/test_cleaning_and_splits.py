"""Cleaning laws and split guarantees on small made-up rows."""

import math

from pyspark.sql import functions as F

from assayflow.functions.text import clean_smiles
from assayflow.operators import splits


def test_clean_smiles_laws(spark):
    # made-up spellings with padding of several kinds
    values = [" CCO ", "\tc1ccccc1\n", " CC(=O)O ", "NULL", " nan ", "None", "", "  ", None, "CcN"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = df.select(clean_smiles("s").alias("c"))
    twice = once.select(clean_smiles("c").alias("c"))
    got = [r["c"] for r in once.collect()]
    assert got == ["CCO", "c1ccccc1", "CC(=O)O", None, None, None, None, None, None, "CcN"]
    assert got == [r["c"] for r in twice.collect()]
    padded = df.select(clean_smiles(F.concat(F.lit("  "), "s", F.lit("\r\n"))).alias("c"))
    assert [r["c"] for r in padded.collect()] == got


def test_group_split_is_exact_whole_and_partition_independent(spark):
    rows = spark.range(0, 3000).select(
        (F.col("id") % 137).cast("string").alias("LigandID"), F.col("id").alias("row")
    )
    a = splits.group_split(rows, 0.10, 42)
    b = splits.group_split(rows.repartition(7, "row"), 0.10, 42)
    test_a = {r[0] for r in a.where("split = 'test'").select("LigandID").distinct().collect()}
    test_b = {r[0] for r in b.where("split = 'test'").select("LigandID").distinct().collect()}
    assert len(test_a) == math.ceil(0.10 * 137)
    assert test_a == test_b
    mixed = a.groupBy("LigandID").agg(F.count_distinct("split").alias("k")).where("k > 1").count()
    assert mixed == 0


def test_sample_rows_size_and_repeat(spark):
    # ids 0..99 appear twice as identical re-sent copies
    rows = spark.range(0, 1000).select(
        (F.col("id") % 900).alias("measurement_id"), ((F.col("id") % 900) * 7).alias("v")
    )
    s1 = splits.sample_rows(rows, 400, 42).collect()
    s2 = splits.sample_rows(rows.repartition(5), 400, 42).collect()
    assert len(s1) == 400
    assert len(splits.sample_rows(rows, 1000, 42).collect()) == 1000
    assert sorted(map(tuple, s1)) == sorted(map(tuple, s2))
    assert len(splits.sample_rows(rows.limit(10), 400, 42).collect()) == 10


def test_sequence_check_fails_on_mixed_lengths(spark):
    import pytest

    from assayflow.operators import encoding

    # made-up usable rows: one sequence one residue short, one with a stray letter
    rows = spark.createDataFrame([("ACDE",), ("ACDE",), (" acd ",), ("ACDX",)], "site_sequence string")
    check = encoding.validate_sequences(rows).first()
    assert (check["seq_length"], check["n_rows"], check["n_wrong_length"], check["n_bad_letters"]) == (4, 4, 1, 1)
    with pytest.raises(ValueError):
        encoding.require_valid_sequences(encoding.validate_sequences(rows))
    assert encoding.require_valid_sequences(encoding.validate_sequences(rows.where("site_sequence = 'ACDE'"))) == 4
