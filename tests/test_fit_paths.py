"""Fits that do not depend on where they run, saved ensembles and chosen descriptors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayflow.operators import external, molecules, twostage
from assayflow.plans import model_fits, model_tables
from assayflow.sources.assays import load_assays
from assayflow.sources.tables import read_table


def test_model_does_not_depend_on_the_size_setting(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 2))
    y = x[:, 0] * 2 + rng.normal(scale=0.1, size=900)
    v = np.arange(900) % 6 == 0
    rows = [(a.tolist(), *(float(k) for k in (~h, b * ~h, b * b * ~h, h, b * h, b * b * h))) for a, b, h in zip(x, y, v)]
    units = spark.createDataFrame(rows, "x array<double>, n_fit double, s_fit double, ss_fit double, n_val double, s_val double, ss_val double")
    params = {**twostage.default_params("depthwise"), "n_rounds": 3, "max_depth": 3, "max_bins": 40}
    here = twostage.fit_units(units, "boosted", params, 2)
    monkeypatch.setattr(twostage, "LOCAL_FIT_MAX_CELLS", 0)
    there = twostage.fit_units(units, "boosted", params, 2)
    assert here["edges"] == there["edges"] and max(map(len, here["edges"])) == 39
    for a, b in zip(here["trees"], there["trees"], strict=True):
        assert a["feature"] == b["feature"] and a["threshold"] == b["threshold"]
        assert np.allclose(a["value"], b["value"])


def test_saved_ensemble_scores_rows_and_uses_important_descriptors(spark, tiny, tmp_path):
    name = "best.csv"
    scores = [("TPSA", "0.5"), ("prot_pos1_hydro", "9"), ("fp_7", "0.75"), ("TPSA", "0.4"), ("MolWt", "n/a"), ("MolLogP", "0.5")]
    (tmp_path / name).write_text("feature,mean_abs_shap\n" + "".join(f"{a},{b}\n" for a, b in scores))
    few = {"n_rounds": 5}
    dirs = [str(tmp_path / "a"), str(tmp_path / "b")]
    model_fits.train_two_stage(spark, tiny, "depthwise", dirs[0], "panel", few, str(tmp_path / name))
    model_fits.train_two_stage(spark, tiny, "symmetric", dirs[1], "external", few)
    chosen = twostage.TwoStageFit.load(spark, dirs[0]).meta["descriptor_names"]
    assert chosen == ["fp_7", "MolLogP", "TPSA"]

    model_fits.combine_models(spark, dict(zip(dirs, (0.25, 0.75))), str(tmp_path / "both"))
    got = model_fits.score_rows_with_ensemble(spark, tiny, str(tmp_path / "both"))
    one, two = (model_fits.score_rows(spark, tiny, d).select("SMILES", "ActiveSiteSeq", F.col("y_pred").alias(n)) for d, n in zip(dirs, "pq"))
    both = got.join(one, ["SMILES", "ActiveSiteSeq"]).join(two, ["SMILES", "ActiveSiteSeq"])
    assert both.count() == got.count() == one.count()
    assert both.where(F.abs(F.col("y_pred") - F.col("p") * 0.25 - F.col("q") * 0.75) > 1e-9).count() == 0


def test_reports_land_in_the_named_folder(spark, tiny, tmp_path):
    report = model_tables.run_report(spark, tiny, str(tmp_path / "r"))
    assert spark.read.text(str(tmp_path / "r" / "reports"), recursiveFileLookup=True).count() == report.count()
    summary = model_tables.importance_summary(spark, tiny, str(tmp_path / "s")).first()
    assert spark.read.json(str(tmp_path / "s" / "summary")).first()["n_samples"] == summary["n_samples"]
    with pytest.raises(Exception, match="(?i)exist"):
        model_tables.run_report(spark, tiny, str(tmp_path / "r"))


def test_forest_does_not_depend_on_the_size_setting(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x, w = rng.normal(size=(200, 2)), rng.poisson(1.0, size=(200, 2)).astype(float)
    rows = [(a.tolist(), d.tolist(), (d * a[0]).tolist(), (d > 0).astype(float).tolist()) for a, d in zip(x, w)]
    units = spark.createDataFrame(rows, "x array<double>, w array<double>, s array<double>, c array<double>")
    params = {**twostage.default_params("forest"), "n_trees": 2, "max_depth": 3, "max_bins": 20}
    here = twostage.fit_units(units, "forest", params, 2)
    monkeypatch.setattr(twostage, "LOCAL_FIT_MAX_CELLS", 0)
    there = twostage.fit_units(units, "forest", params, 2)
    assert here["edges"] == there["edges"]
    for a, b in zip(here["trees"], there["trees"], strict=True):
        assert a["feature"] == b["feature"] and a["threshold"] == b["threshold"]


def test_missing_descriptors_become_exact_medians(spark, tiny):
    """Missing descriptor values become pandas' median over the collapsed rows."""
    collapsed = molecules.collapsed_rows(load_assays(read_table(spark, tiny, "assays"))).cache()
    values = read_table(spark, tiny, "ligand_descriptor_values")
    filled, _ = external.median_impute_descriptors(collapsed, values)
    latest = external.latest_values(external.keyed_values(values))
    raw = external.per_collapsed_values(collapsed, latest, external.descriptor_names(values)).toPandas()
    raw["value"] = raw["value"].fillna(raw.groupby("descriptor")["value"].transform("median"))
    keys = ["ligand_smiles", "site_sequence", "descriptor"]
    got = filled.toPandas().set_index(keys)["value"].astype(float).sort_index()
    want = raw.set_index(keys)["value"].astype(float).sort_index()
    assert got.index.equals(want.index) and np.allclose(got, want, equal_nan=True)
