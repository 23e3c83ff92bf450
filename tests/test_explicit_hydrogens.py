"""Hydrogens written as atoms belong to their neighbour; isotopes and ions stay atoms."""

from assayflow.operators.molecules import describe_spellings, ligand_identity


def test_written_hydrogens_do_not_change_a_molecule(spark):
    same = [("[H]O[H]", "O"), ("[H]C([H])([H])C", "CC"), ("[H]c1ccccc1", "C1=CC=CC=C1"), ("[H]N(C)C(C)=O", "CNC(C)=O")]
    others = ["[2H]O[2H]", "[H][H]", "[H+]", "CCC"]
    rows = [(s,) for pair in same for s in pair] + [(s,) for s in others]
    keys = {r["smiles"]: r["LigandID"] for r in ligand_identity(describe_spellings(spark.createDataFrame(rows, "ligand_smiles string"))).collect()}
    assert all(keys[a] == keys[b] for a, b in same)
    assert len(set(keys.values())) == len(same) + len(others)
