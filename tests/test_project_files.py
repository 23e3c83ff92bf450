"""Training as a project's importance and tuning files describe it."""

import json

import pytest
from pyspark.sql import functions as F

from assayflow.operators import descriptors, molecules, twostage
from assayflow.plans import model_fits


def test_chosen_bits_and_descriptors(spark):
    rows = spark.createDataFrame([("CCO",), ("OCC",), ("c1ccccc1",)], "ligand_smiles string")
    spellings = molecules.describe_spellings(rows)
    bits = {r["smiles"]: set(r["bits"]) for r in descriptors.circular_fingerprint(spellings).collect()}
    one = min(bits["CCO"] - bits["c1ccccc1"])
    ids = {r["smiles"]: r["LigandID"] for r in molecules.ligand_identity(spellings).collect()}
    got = twostage.panel_descriptors(rows, [f"fp_{one}", "MolWt"]).collect()
    assert {(r["LigandID"], r["descriptor"]): round(r["value"], 2) for r in got} == {
        (ids["CCO"], f"fp_{one}"): 1.0, (ids["c1ccccc1"], f"fp_{one}"): 0.0, (ids["CCO"], "MolWt"): 46.07, (ids["c1ccccc1"], "MolWt"): 78.11}
    assert len(got) == 4
    with pytest.raises(ValueError, match="fp_2048, BertzCT"):
        twostage.panel_descriptors(rows, ["fp_1", "fp_2048", "MolWt", "BertzCT"])


def test_files_decide_descriptors_and_settings(spark, tiny, tmp_path):
    # made-up tuning file in the layout of a booster's search output
    tuning = tmp_path / "tuned.json"
    tuning.write_text(json.dumps({"params": {"max_depth": "3", "learning_rate": 0.3}, "n_estimators": 7}, indent=1))
    test = model_fits.train_from_project_files(spark, tiny, tuning_file=str(tuning), out_dir=str(tmp_path / "out"))
    report = json.loads(spark.read.text(str(tmp_path / "out" / "report")).first()[0])
    assert {k: report["settings"][k] for k in ("max_depth", "learning_rate", "n_rounds", "patience")} == {
        "max_depth": 3, "learning_rate": 0.3, "n_rounds": 7, "patience": 100}
    assert report["descriptor_names"] == model_fits.important_descriptors(spark, tiny)
    assert any(n.startswith("fp_") for n in report["descriptor_names"])
    assert test.count() == report["test"]["n_rows"] + test.where("isnan(y_test) or abs(y_test) = double('inf')").count()
    assert test.where(F.abs(F.col("y_pred") - F.col("pred_baseline_ligand") - F.col("pred_residual_mutation")) > 1e-9).count() == 0


def test_missing_files(spark, tiny, tmp_path):
    defaults = {"max_depth": 6, "learning_rate": 0.1, "n_rounds": 1000, "patience": 100}
    assert model_fits.tuned_settings(spark, tiny, str(tmp_path / "none.json")) == ("depthwise", defaults)
    assert model_fits.tuned_settings(spark, tiny, "no such file") == ("depthwise", defaults)
    with pytest.raises(ValueError, match="no such file"):
        model_fits.important_descriptors(spark, tiny, "no such file")
    with pytest.raises(Exception, match="none.csv"):
        model_fits.important_descriptors(spark, tiny, str(tmp_path / "none.csv"))
