"""Molecule identity, descriptors, fingerprints and sequence encodings."""

from pyspark.sql import functions as F

from assayflow.functions.residues import feature_names_delta
from assayflow.operators import descriptors, encoding, molecules


def _spellings(spark, smiles):
    return molecules.describe_spellings(spark.createDataFrame([(s,) for s in smiles], "ligand_smiles string"))


def test_respelling_keeps_key_and_descriptors(spark):
    # the same molecules written with other ring digits, atom order and bond spelling
    same = ["c1ccccc1O", "Oc1ccccc1", "C1=CC=CC=C1O", "c2ccccc2O"]
    other = ["c1ccccc1N", "CCO"]
    sp = _spellings(spark, same + other).cache()
    ids = {r["smiles"]: r["LigandID"] for r in molecules.ligand_identity(sp).collect()}
    assert len({ids[s] for s in same}) == 1
    assert len({ids[s] for s in same + other}) == 3
    panel = {r["smiles"]: r for r in descriptors.descriptor_panel(sp).collect()}
    weights = {round(panel[s]["MolWt"], 3) for s in same}
    assert weights == {94.113}
    assert panel["CCO"]["NumHDonors"] == 1.0
    assert panel["CCO"]["NumRotatableBonds"] == 0.0


def test_fingerprint_bits_in_range_and_repeatable(spark):
    sp = _spellings(spark, ["CC(=O)Nc1ccc(O)cc1", "CCO"])
    fp = {r["smiles"]: r["bits"] for r in descriptors.circular_fingerprint(sp).collect()}
    again = {r["smiles"]: r["bits"] for r in descriptors.circular_fingerprint(sp.repartition(3)).collect()}
    assert fp == again
    assert all(0 <= b < 2048 for bits in fp.values() for b in bits)
    assert len(fp["CC(=O)Nc1ccc(O)cc1"]) > len(fp["CCO"])


def test_invalid_spellings_are_rejected(spark):
    sp = _spellings(spark, ["C1CC", "C(C", "CXC", "CCO"])
    valid = {r["smiles"]: r["valid"] for r in sp.collect()}
    assert valid == {"C1CC": False, "C(C": False, "CXC": False, "CCO": True}


def test_delta_encoding_laws(spark):
    ref = "ACDE"
    seqs = spark.createDataFrame([("ACDE",), ("ACDK",), ("WCDK",)], "sequence string")
    vec = {r["sequence"]: r["x"] for r in encoding.delta_vectors(seqs, ref).collect()}
    names = feature_names_delta(4)
    assert len(names) == 20 and all(len(v) == 20 for v in vec.values())
    assert vec["ACDE"] == [0.0] * 20
    changed = [i for i, n in enumerate(names) if n.endswith("_changed")]
    assert sum(vec["WCDK"][i] for i in changed) == 2
    # hydro(K) - hydro(E) = -3.9 - (-3.5)
    assert abs(vec["ACDK"][names.index("pos4_dhydro")] + 0.4) < 1e-9
    long = encoding.delta_encode(seqs, ref).where(F.col("sequence") == "ACDK")
    assert long.count() == 20
