"""Features learned from training rows, and descriptors per molecule."""

import statistics

from assayflow.operators.descriptors import panel_per_ligand
from assayflow.operators.molecules import describe_spellings
from assayflow.operators.twostage import leak_free_features


def test_held_out_rows_change_no_training_row(spark):
    rows = [("A", "CC", "ACD", 5.0, "train"), ("A", "CC", "acd ", 5.5, "train"), ("B", "CO", "ACE", 6.0, "train"), ("C", "CN", "ACD", 4.0, "train"),
            ("T", "CF", "AAA", 7.0, "test"), ("T", "CF", " AAA", 7.0, "test"), ("T", "CF", "AAA ", 7.0, "test")]
    prepared = spark.createDataFrame(rows, "LigandID string, ligand_smiles string, site_sequence string, binding_affinity double, split string")

    def features(test_value):
        values = [("A", "d", 1.0), ("B", "d", float("nan")), ("C", "d", 4.0), ("T", "d", test_value), ("T", "only_test", 3.0)]
        table, learned = leak_free_features(prepared, spark.createDataFrame(values, "LigandID string, descriptor string, value double"), ["d", "only_test"])
        return {(r["ligand_smiles"], r["site_sequence"]): r for r in table.collect()}, learned

    got, learned = features(100.0)
    # The median counts the two rows of the first molecule twice.
    assert learned == {"reference": "ACD", "medians": {"d": statistics.median([1.0, 1.0, 4.0]), "only_test": None}}
    assert got["CO", "ACE"]["d"] == 1.0 and got["CF", "AAA"]["d"] == 100.0 and got["CO", "ACE"]["only_test"] is None
    assert got["CC", "acd "]["deltas"] == [0.0] * 15 and got["CO", "ACE"]["deltas"][10:] == [1.0, 0.0, 0.0, 0.0, 0.0]
    other, _ = features(None)
    assert {k: r for k, r in got.items() if r["split"] == "train"} == {k: r for k, r in other.items() if r["split"] == "train"}
    assert other["CF", "AAA"]["d"] == 1.0


def test_spellings_of_a_molecule_share_a_row(spark):
    spellings = [("Oc1ccccc1",), ("C1=CC=CC=C1O",), ("CCO",), ("OCC",), ("not one",)]
    got = {r["spelling"]: r for r in panel_per_ligand(describe_spellings(spark.createDataFrame(spellings, "ligand_smiles string"))).collect()}
    assert {k: r["n_spellings"] for k, r in got.items()} == {"C1=CC=CC=C1O": 2, "CCO": 2}
    assert (got["CCO"]["MolWt"], got["CCO"]["NumHDonors"], got["C1=CC=CC=C1O"]["NumHDonors"]) == (46.069, 1.0, 1.0)
    assert round(got["CCO"]["TPSA"], 2) == 20.23
    # Written otherwise, the molecule has the same descriptors.
    alone = panel_per_ligand(describe_spellings(spark.createDataFrame([("Oc1ccccc1",)], "ligand_smiles string"))).first()
    assert alone[2:] == got["C1=CC=CC=C1O"][2:]
