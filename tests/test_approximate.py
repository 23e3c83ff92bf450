"""Approximate summaries stay within their stated tolerances of exact answers."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from assayflow.functions.text import normalize_sequence
from assayflow.operators.cleaning import complete_rows
from assayflow.plans import assay_tables


def test_affinity_quantiles_within_one_percent_of_rank(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    est = {r["sequence"]: r for r in assay_tables.approx_affinity_quantiles(spark, data_dir).collect()}
    rows = (
        complete_rows(assay_tables.assays(spark, data_dir))
        .where(~F.isnan("binding_affinity") & (F.abs("binding_affinity") != float("inf")))
        .groupBy(normalize_sequence("site_sequence").alias("sequence"))
        .agg(F.sort_array(F.collect_list("binding_affinity")).alias("v"))
        .collect()
    )
    for r in rows:
        values = np.asarray(r["v"])
        n = len(values)
        assert est[r["sequence"]]["n_rows"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            got = est[r["sequence"]][col]
            ranks = np.nonzero(values == got)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - target)) <= max(1, 0.01 * n), (r["sequence"], col)


def test_distinct_ligands_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    est = {r["month"]: r["est_distinct"] for r in assay_tables.approx_distinct_ligands(spark, data_dir).collect()}
    exact = (
        complete_rows(assay_tables.assays(spark, data_dir))
        .groupBy(F.trunc("measured_at", "month").alias("month"))
        .agg(F.count_distinct("ligand_smiles").alias("n"))
        .collect()
    )
    for r in exact:
        assert abs(est[r["month"]] - r["n"]) <= 0.05 * r["n"], r["month"]
