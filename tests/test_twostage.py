"""The two-stage estimator on the smallest tables with its default settings."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from assayflow.operators import twostage


@pytest.fixture(scope="module")
def prepared(spark, tiny):
    assays = spark.read.parquet(os.path.join(tiny, "assays.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="prepared-"), "table")
    return twostage.write_table(twostage.prepare_training_set(assays), out)


@pytest.fixture(scope="module")
def features(prepared):
    return twostage.panel_descriptors(prepared).cache()


def test_prepared_split_is_whole_and_exact(prepared):
    n_lig = prepared.select("LigandID").distinct().count()
    n_test = prepared.where("split = 'test'").select("LigandID").distinct().count()
    assert n_test == -(-n_lig // 10)
    assert prepared.groupBy("LigandID").agg(F.count_distinct("split").alias("k")).where("k > 1").count() == 0
    assert prepared.groupBy("ligand_smiles", "site_sequence").count().where("count > 1").count() == 0


def test_fit_score_save_load(spark, prepared, features):
    fitted = twostage.fit_two_stage(prepared, features, "depthwise")
    scored = fitted.transform(prepared, features).cache()
    bad = scored.where(F.abs(F.col("y_pred") - F.col("pred_baseline_ligand") - F.col("pred_residual_mutation")) > 1e-9)
    assert bad.count() == 0
    per_ligand = scored.groupBy("LigandID").agg(F.count_distinct("pred_baseline_ligand").alias("k"))
    assert per_ligand.where("k > 1").count() == 0

    # changing test targets does not change the model
    shifted = prepared.withColumn(
        "binding_affinity", F.when(F.col("split") == "test", F.col("binding_affinity") + 3.0).otherwise(F.col("binding_affinity"))
    )
    refit = twostage.fit_two_stage(shifted, features, "depthwise")
    assert refit.meta["model_a"]["trees"] == fitted.meta["model_a"]["trees"]
    assert refit.meta["model_b"]["trees"] == fitted.meta["model_b"]["trees"]

    path = tempfile.mkdtemp(prefix="model-")
    fitted.save(spark, path)
    again = twostage.TwoStageFit.load(spark, path).transform(prepared, features)
    joined = scored.join(again.select("SMILES", "ActiveSiteSeq", F.col("y_pred").alias("p2")), ["SMILES", "ActiveSiteSeq"])
    assert joined.count() == scored.count()
    assert joined.where(F.abs(F.col("y_pred") - F.col("p2")) > 1e-12).count() == 0

    report = twostage.run_report(fitted, scored)
    assert report["train"]["RMSE"] < report["train"]["RMSE_stage_a"]
    with pytest.raises(FileNotFoundError):
        twostage.TwoStageFit.load(spark, os.path.join(path, "missing"))
