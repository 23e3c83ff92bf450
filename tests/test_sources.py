"""Reading exports from CSV: index columns, missing columns, typed targets."""

import os
import tempfile

import pytest

from assayflow.sources import assays


def _write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)
    return folder


def test_csv_assays_are_typed_and_index_dropped(spark):
    # made-up export with a pandas index column and text targets
    folder = _write(
        ",ligand_smiles,site_sequence,binding_affinity\n0,CCO,ACDE,5.5\n1,CCN,ACDE,NA\n2,CCC,ACDE,inf\n3,CCS,ACDE,\n",
        "export.csv",
    )
    df = assays.load_assays(assays.read_assays(spark, os.path.join(folder, "export.csv")))
    assert df.columns == ["ligand_smiles", "site_sequence", "binding_affinity"]
    got = {r["ligand_smiles"]: r["binding_affinity"] for r in df.collect()}
    assert got["CCO"] == 5.5 and got["CCN"] is None and got["CCS"] is None and got["CCC"] == float("inf")


def test_missing_columns_are_named(spark):
    folder = _write("ligand_smiles,sequence,binding_affinity\nCCO,ACDE,5.0\n", "bad.csv")
    with pytest.raises(ValueError, match="site_sequence"):
        assays.load_assays(assays.read_assays(spark, os.path.join(folder, "bad.csv")))
