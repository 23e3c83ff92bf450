"""Descriptors and fingerprints do not depend on how aromatic rings are spelled."""

import pytest

from assayflow.functions.smiles import describe
from assayflow.operators import descriptors, molecules

SPELLINGS = {
    "phenol": ("c1ccccc1O", "C1=CC=CC=C1O", "OC1=CC=CC=C1"),
    "indole": ("c1ccc2[nH]ccc2c1", "C1=CC=C2NC=CC2=C1"),
    "naphthalene": ("c1ccc2ccccc2c1", "C1=CC=C2C=CC=CC2=C1"),
    "azulene": ("c1ccc2cccc2cc1", "C1=CC=C2C=CC=C2C=C1"),
    "pyridone": ("O=c1cccc[nH]1", "O=C1C=CC=CN1"),
    "biphenyl": ("c1ccccc1-c1ccccc1", "c1ccccc1c1ccccc1", "C1=CC=CC=C1C1=CC=CC=C1"),
}


def test_spellings_share_descriptors_and_fingerprints(spark):
    rows = [(name, s) for name, every in SPELLINGS.items() for s in every]
    described = molecules.describe_spellings(spark.createDataFrame(rows, "name string, ligand_smiles string"))
    panel = {r["smiles"]: tuple(round(v, 9) for v in r[1:]) for r in descriptors.descriptor_panel(described).collect()}
    bits = {r["smiles"]: r["bits"] for r in descriptors.circular_fingerprint(described).collect()}
    for name, (first, *others) in SPELLINGS.items():
        for other in others:
            assert panel[other] == panel[first] and bits[other] == bits[first], name


@pytest.mark.parametrize("text, aromatic", [
    ("C1=CC=CC=C1", 6), ("C1=CCCCC1", 0), ("C1=CC=CO1", 5), ("C1=COC=CO1", 0), ("C1=CC=C1", 0), ("C=1C=CC(=C)C=1", 0), ("CCO", 0),
])
def test_rings_told_aromatic(text, aromatic):
    assert sum(a["in_aromatic_ring"] for a in describe(text)["atoms"]) == aromatic
