"""Molecule keys read straight from the spellings."""

from assayflow.operators import molecules

SPELLINGS = ["CCO", "OCC", "c1ccccc1", "C1=CC=CC=C1", "[H]c1ccccc1", "N[C@@H](C)C(=O)O", "N[C@H](C)C(=O)O", "[Na+].[Cl-]", "C[N+](C)(C)C", "C1CC", "[13CH4]"]


def test_keys_are_those_of_the_described_molecules(spark):
    rows = spark.createDataFrame([(s,) for s in SPELLINGS + [None, "CCO"]], "ligand_smiles string")
    keys = {r["ligand_smiles"]: r["LigandID"] for r in molecules.spelling_keys(rows).collect()}
    described = molecules.ligand_identity(molecules.describe_spellings(rows))
    assert keys == {r["smiles"]: r["LigandID"] for r in described.collect()}
    assert set(SPELLINGS) - set(keys) == {"C1CC"}
    assert keys["CCO"] == keys["OCC"] == "LIGf040e822ee2ee96fce41d70bb63ebbd9"
    assert keys["c1ccccc1"] == keys["C1=CC=CC=C1"] == keys["[H]c1ccccc1"] == "LIGe1c917112d1674c2b6c09a1515d73b48"
    assert keys["N[C@@H](C)C(=O)O"] == "LIG1b72feb095b21001b326859cade6f4cc"
    assert len(set(keys.values())) == 7


def test_few_spellings_are_parsed_by_all_tasks(spark):
    rows = spark.createDataFrame([("C" * n,) for n in range(1, 200)], "ligand_smiles string")
    parsed = molecules.spelling_keys(rows)
    assert parsed.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
