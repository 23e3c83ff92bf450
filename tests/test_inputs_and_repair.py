"""Inputs that change or lack columns, repaired affinities, and joins of hot spellings."""

import os

import pytest
from pyspark.sql import functions as F

from assayflow.operators import cleaning, molecules
from assayflow.plans import assay_tables
from assayflow.sources.tables import read_table
from tests.oracle import assert_same


def test_repaired_affinities(spark, tiny):
    assert_same(assay_tables.repair_nanomolar_affinities(spark, tiny), tiny, cleaning.REPAIR_NANOMOLAR_SQL)


def test_replaced_file_gives_new_rows(spark, tiny, tmp_path):
    rows = read_table(spark, tiny, "assays")
    path = str(tmp_path / "assays.parquet")
    counts = []
    for part in (0, 1):
        rows.where(F.col("measurement_id") % 2 == part).write.mode("overwrite").parquet(path)
        spark.catalog.refreshByPath(path)
        got = assay_tables.collapse_replicates(spark, str(tmp_path))
        want = molecules.usable_rows(rows.where(F.col("measurement_id") % 2 == part))
        counts.append(got.count())
        assert counts[-1] == want.select("ligand_smiles", "site_sequence").distinct().count()
        assert got.agg(F.sum("n_replicates")).first()[0] == want.count()
    assert counts[0] != counts[1]


@pytest.mark.parametrize("table, column", [("assays", "site_sequence"), ("importance_scores", "mean_abs_shap")])
def test_missing_column_is_named(spark, tiny, tmp_path, table, column):
    path = os.path.join(tmp_path, f"{table}.parquet")
    read_table(spark, tiny, table).drop(column).write.parquet(path)
    with pytest.raises(ValueError, match=column):
        read_table(spark, str(tmp_path), table)
