"""Models fitted at a date, and members fitted for one ensemble."""

import math
from datetime import date, datetime, timezone

import pytest

from assayflow.operators import twostage
from assayflow.plans import model_fits
from assayflow.plans.assay_tables import assays

CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_members_share_held_out_rows_and_their_ensemble_adds_up(spark, tiny, tmp_path):
    members = {"xgb": "depthwise", "catboost": "symmetric"}
    weights = model_fits.train_ensemble(spark, tiny, str(tmp_path), members)
    assert abs(sum(weights.values()) - 1) < 1e-12 and min(weights.values()) >= 0
    preds = spark.read.parquet(str(tmp_path / "training" / "predictions")).toPandas()
    assert preds["y_pred"].notna().all() and not preds.duplicated(["model", "SMILES", "ActiveSiteSeq"]).any()
    one, two = (preds[preds["model"] == m].set_index("row_id")[["SMILES", "ActiveSiteSeq", "y_test", "split"]].sort_index() for m in members)
    assert one.equals(two) and len(one) and (preds.groupby("LigandID")["split"].nunique() == 1).all()
    rows = spark.read.parquet(str(tmp_path / "training" / "rows")).select("LigandID", "split").distinct().toPandas()
    sizes = rows["split"].value_counts()
    assert sizes["valid"] == math.ceil(0.15 * (sizes["valid"] + sizes["train"]))

    got = model_fits.score_rows_with_ensemble(spark, tiny, str(tmp_path)).toPandas()
    blend = sum(got[m] * w for m, w in weights.items())
    assert (abs(got["y_pred"] - blend) < 1e-9).all()
    # The same row has the same prediction here as when the members were trained.
    both = got.merge(preds[preds["model"] == "xgb"], on=["SMILES", "ActiveSiteSeq"])
    assert len(both) == len(one) and (abs(both["xgb"] - both["y_pred_y"]) < 1e-9).all()
    with pytest.raises(FileNotFoundError):
        twostage.load_ensemble(spark, str(tmp_path / "none"))
