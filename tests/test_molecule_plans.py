"""Molecule features are worked out within each molecule's row, and are never sent whole to the driver."""

import re

from assayflow.operators import descriptors, molecules, twostage


def _joins(df):
    return re.findall(r"(\w+Join) ", df._jdf.queryExecution().sparkPlan().toString())


def _spellings(spark):
    # An inline table, so that Spark knows it to be small.
    return molecules.describe_spellings(spark.sql("SELECT * FROM VALUES ('CC(=O)Nc1ccc(O)cc1'), ('CCCC#N'), ('C') AS t(ligand_smiles)"))


def test_panel_joins_only_the_fixed_table_of_polar_surfaces(spark):
    panel = descriptors.descriptor_panel(_spellings(spark))
    assert _joins(panel) == ["BroadcastHashJoin"]
    found = {r["smiles"]: r for r in panel.collect()}
    assert found["CC(=O)Nc1ccc(O)cc1"]["NumRotatableBonds"] == 2.0 and found["CC(=O)Nc1ccc(O)cc1"]["NumHDonors"] == 2.0
    assert found["CCCC#N"]["NumRotatableBonds"] == 1.0 and found["C"]["NumRotatableBonds"] == 0.0


def test_trainers_do_not_broadcast_molecules(spark):
    prepared = spark.sql("SELECT * FROM VALUES ('CCCC#N'), ('c1ccccc1O'), ('Oc1ccccc1') AS t(ligand_smiles)")
    found = twostage.panel_descriptors(prepared)
    assert _joins(found).count("BroadcastHashJoin") == 1
    assert found.count() == 2 * len(descriptors.PANEL)
    per_ligand = descriptors.panel_per_ligand(molecules.describe_spellings(prepared))
    assert _joins(per_ligand).count("BroadcastHashJoin") == 1
    assert {r["spelling"]: r["n_spellings"] for r in per_ligand.collect()} == {"CCCC#N": 1, "Oc1ccccc1": 2}
