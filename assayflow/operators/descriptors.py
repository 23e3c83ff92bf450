"""Ligand descriptors and circular fingerprints computed from molecule graphs.

Everything here is a Spark job over the spelling table of ``operators.molecules``:
atoms are typed from their neighbours within each molecule's atom and bond arrays,
per-atom contributions come from small literal tables, and per-molecule values are
grouped sums. The fingerprint is Morgan's circular environment hashing (Rogers and
Hahn 2010), run as ``radius`` rounds over each molecule's labels.

The values follow the published definitions (Lipinski donor and acceptor
counts, Ertl's topological polar surface area, Wildman and Crippen's logP
contributions, strict rotatable bonds) at the level of atom types listed in
the tables below; they are not a bit-for-bit copy of any chemistry toolkit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.operators.molecules import atom_weight_milli, ligand_identity
from assayflow.session import cut_lineage

FINGERPRINT_BITS = 2048
PANEL = ("MolWt", "MolLogP", "NumHDonors", "NumHAcceptors", "TPSA", "NumRotatableBonds")

# Ertl et al. (2000) polar surface contributions of nitrogen and oxygen types.
# Key: element, aromatic, charge, hydrogens, single, double, triple, aromatic bonds.
TPSA_CONTRIBUTIONS = [
    ("N", False, 0, 0, 3, 0, 0, 0, 3.24),
    ("N", False, 0, 0, 1, 1, 0, 0, 12.36),
    ("N", False, 0, 0, 0, 0, 1, 0, 23.79),
    ("N", False, 0, 0, 1, 2, 0, 0, 11.68),
    ("N", False, 0, 0, 0, 1, 1, 0, 13.60),
    ("N", False, 0, 1, 2, 0, 0, 0, 12.03),
    ("N", False, 0, 1, 0, 1, 0, 0, 23.85),
    ("N", False, 0, 2, 1, 0, 0, 0, 26.02),
    ("N", False, 1, 0, 4, 0, 0, 0, 0.00),
    ("N", False, 1, 0, 2, 1, 0, 0, 3.01),
    ("N", False, 1, 0, 1, 0, 1, 0, 4.36),
    ("N", False, 1, 1, 3, 0, 0, 0, 4.44),
    ("N", False, 1, 1, 1, 1, 0, 0, 13.97),
    ("N", False, 1, 2, 2, 0, 0, 0, 16.61),
    ("N", False, 1, 2, 0, 1, 0, 0, 25.59),
    ("N", False, 1, 3, 1, 0, 0, 0, 27.64),
    ("N", True, 0, 0, 0, 0, 0, 2, 12.89),
    ("N", True, 0, 0, 0, 0, 0, 3, 4.41),
    ("N", True, 0, 0, 1, 0, 0, 2, 4.93),
    ("N", True, 0, 0, 0, 1, 0, 2, 8.39),
    ("N", True, 0, 1, 0, 0, 0, 2, 15.79),
    ("N", True, 1, 0, 0, 0, 0, 3, 4.10),
    ("N", True, 1, 0, 1, 0, 0, 2, 3.88),
    ("N", True, 1, 1, 0, 0, 0, 2, 14.14),
    ("O", False, 0, 0, 2, 0, 0, 0, 9.23),
    ("O", False, 0, 0, 0, 1, 0, 0, 17.07),
    ("O", False, 0, 1, 1, 0, 0, 0, 20.23),
    ("O", False, -1, 0, 1, 0, 0, 0, 23.06),
    ("O", True, 0, 0, 0, 0, 0, 2, 13.14),
]
# Nitrogen and oxygen types missing from the table get these generic values.
TPSA_FALLBACK = {"N": 12.0, "O": 14.0}

# Wildman and Crippen (1999) logP contributions for broad atom classes, with
# the contribution of each attached hydrogen. Class: (heavy atom, per H).
LOGP_CLASSES = {
    "C_aliphatic": (0.1441, 0.1230),
    "C_aliphatic_hetero": (-0.2035, 0.1230),
    "C_unsaturated": (0.1551, 0.1230),
    "C_carbonyl": (-0.1526, 0.1230),
    "C_aromatic": (0.1581, 0.1230),
    "C_aromatic_hetero": (0.1360, 0.1230),
    "N_amine": (-0.7096, 0.2142),
    "N_amide": (-0.4806, 0.2142),
    "N_aromatic": (-0.4806, 0.2142),
    "N_other": (-0.3187, 0.2142),
    "O_hydroxyl": (-0.2893, -0.2677),
    "O_ether": (-0.0684, 0.0),
    "O_carbonyl": (-0.1526, 0.0),
    "O_aromatic": (0.1552, 0.0),
    "S": (0.6482, 0.0),
    "F": (0.4202, 0.0),
    "Cl": (0.6895, 0.0),
    "Br": (0.8456, 0.0),
    "I": (0.8857, 0.0),
    "P": (0.8612, 0.0),
    "B": (0.0, 0.0),
    "other": (0.0, 0.0),
}

HETERO = ("N", "O", "P", "S")


def _bonded(spellings: DataFrame) -> DataFrame:
    """The valid spellings with every atom's bonds in ``sides``: bond order, in_ring and the other atom."""
    side = lambda b, i: F.struct(
        b["resonance_order"].alias("order"), b["in_ring"].alias("in_ring"), (b["atom_a"] + b["atom_b"] - i).alias("nbr"))
    return spellings.where("valid").select(
        "smiles", "atoms", F.transform("incident", lambda near, i: F.transform(near, lambda b: side(_at("bonds", b), i))).alias("sides"))


def _at(array: str, i: Column) -> Column:
    return F.element_at(array, i + 1)


def _atom_profile(a: Column, i: Column) -> Column:
    """An atom with its bond profile and neighbour context."""
    near = _at("sides", i)
    element = lambda s: _at("atoms", s["nbr"])["element"]
    bonds = lambda order: F.size(F.filter(near, lambda s: s["order"] == order)).cast("long")
    # Atoms with a double bond to N, O, P or S are carbonyl-like centres.
    centre = lambda j: F.exists(_at("sides", j), lambda s: (s["order"] == 2.0) & element(s).isin(*HETERO))
    inner = lambda j: (_at("atoms", j)["degree"] >= 2) & ~F.exists(_at("sides", j), lambda s: s["order"] == 3.0)
    # A bond counts at its first atom.
    turns = F.filter(near, lambda s: (s["nbr"] > i) & (s["order"] == 1.0) & ~s["in_ring"] & inner(i) & inner(s["nbr"]))
    return F.struct(
        *[a[n].alias(n) for n in ("atom_index", "element", "charge", "isotope", "h_count", "degree")],
        a["in_aromatic_ring"].alias("aromatic"),
        bonds(1.0).alias("n_single"), bonds(2.0).alias("n_double"), bonds(3.0).alias("n_triple"), bonds(1.5).alias("n_aromatic"),
        F.exists(near, lambda s: s["in_ring"]).alias("in_ring"),
        F.exists(near, lambda s: element(s).isin(*HETERO)).alias("hetero_nbr"),
        F.exists(near, lambda s: (s["order"] == 2.0) & (element(s) == "O")).alias("dbl_o"),
        F.exists(near, lambda s: (s["order"] == 1.0) & centre(s["nbr"])).alias("next_to_dbl_hetero"),
        F.size(turns).alias("n_rotatable"),
    )


def typed_atoms(spellings: DataFrame) -> DataFrame:
    """Atoms with their bond profile and neighbour context, one row per atom.

    A molecule's atoms and bonds are in one row, so neighbours are looked up there and
    nothing is joined.
    """
    return _bonded(spellings).select("smiles", F.explode(F.transform("atoms", _atom_profile)).alias("a")).select("smiles", "a.*")


def _tpsa_lookup(t: DataFrame) -> DataFrame:
    spark = t.sparkSession
    table = spark.createDataFrame(
        TPSA_CONTRIBUTIONS,
        "element string, aromatic boolean, charge int, h_count int, n_single long, n_double long, "
        "n_triple long, n_aromatic long, psa double",
    )
    keys = ["element", "aromatic", "charge", "h_count", "n_single", "n_double", "n_triple", "n_aromatic"]
    fallback = F.create_map(*[x for k, v in TPSA_FALLBACK.items() for x in (F.lit(k), F.lit(v))])
    # Ertl's table has a few dozen rows: a broadcast of fixed size.
    return t.join(F.broadcast(table), keys, "left").withColumn(
        "psa",
        F.when(F.col("element").isin("N", "O"), F.coalesce("psa", F.try_element_at(fallback, F.col("element"))))
        .otherwise(F.lit(0.0)),
    )


def _logp_class() -> F.Column:
    e, arom = F.col("element"), F.col("aromatic")
    return (
        F.when((e == "C") & arom & F.col("hetero_nbr"), "C_aromatic_hetero")
        .when((e == "C") & arom, "C_aromatic")
        .when((e == "C") & F.col("dbl_o"), "C_carbonyl")
        .when((e == "C") & ((F.col("n_double") + F.col("n_triple")) > 0), "C_unsaturated")
        .when((e == "C") & F.col("hetero_nbr"), "C_aliphatic_hetero")
        .when(e == "C", "C_aliphatic")
        .when((e == "N") & arom, "N_aromatic")
        .when((e == "N") & F.col("next_to_dbl_hetero"), "N_amide")
        .when((e == "N") & (F.col("n_double") + F.col("n_triple") == 0), "N_amine")
        .when(e == "N", "N_other")
        .when((e == "O") & arom, "O_aromatic")
        .when((e == "O") & (F.col("n_double") > 0), "O_carbonyl")
        .when((e == "O") & (F.col("h_count") > 0), "O_hydroxyl")
        .when(e == "O", "O_ether")
        .when(e.isin("S", "F", "Cl", "Br", "I", "P", "B"), e)
        .otherwise("other")
    )


def _class_map(index: int) -> F.Column:
    return F.create_map(*[x for k, v in LOGP_CLASSES.items() for x in (F.lit(k), F.lit(v[index]))])


def descriptor_panel(spellings: DataFrame) -> DataFrame:
    """Six descriptors per valid spelling: MolWt, MolLogP, NumHDonors,
    NumHAcceptors, TPSA, NumRotatableBonds (wide, one row per spelling)."""
    t = _tpsa_lookup(typed_atoms(spellings))
    e, h, q = F.col("element"), F.col("h_count"), F.col("charge")
    valence = F.col("n_single") + 2 * F.col("n_double") + 3 * F.col("n_triple") + F.col("n_aromatic") + h
    donor = ((e == "N") & (h > 0)) | (e.isin("O", "S") & (h == 1) & (q == 0))
    acceptor = (
        (e.isin("O") & (q < 0))
        | ((e == "O") & (q == 0) & (h == 0))
        | ((e == "O") & (q == 0) & (h == 1) & ~F.col("next_to_dbl_hetero"))
        | ((e == "S") & ~F.col("aromatic") & (q == 0) & (valence == 2) & ((h == 0) | ~F.col("next_to_dbl_hetero")))
        | ((e == "N") & ~F.col("aromatic") & (q == 0) & (valence == 3) & ~F.col("next_to_dbl_hetero"))
        | ((e == "N") & F.col("aromatic") & (q == 0) & (h == 0))
        | (e.isin("O", "S") & F.col("aromatic") & (q == 0))
    )
    cls = _logp_class()
    logp = F.try_element_at(_class_map(0), cls) + h * F.try_element_at(_class_map(1), cls)
    # Strict rotatable bonds: acyclic single bonds between two non-terminal heavy atoms,
    # neither of which carries a triple bond.
    return t.groupBy("smiles").agg(
        (F.sum(atom_weight_milli()) / F.lit(1000.0)).alias("MolWt"),
        F.sum(logp).alias("MolLogP"),
        F.count_if(donor).cast("double").alias("NumHDonors"),
        F.count_if(acceptor).cast("double").alias("NumHAcceptors"),
        F.sum("psa").alias("TPSA"),
        F.sum("n_rotatable").cast("double").alias("NumRotatableBonds"),
    )


def panel_long(panel: DataFrame) -> DataFrame:
    """smiles, descriptor, value from the wide panel."""
    return panel.select(
        "smiles",
        F.explode(F.array(*[F.struct(F.lit(n).alias("descriptor"), F.col(n).cast("double").alias("value")) for n in PANEL]))
        .alias("d"),
    ).select("smiles", "d.descriptor", "d.value")


def circular_fingerprint(spellings: DataFrame, radius: int = 2, n_bits: int = FINGERPRINT_BITS) -> DataFrame:
    """Folded Morgan fingerprint: smiles, sorted distinct set bits (0..n_bits-1).

    Round 0 labels each atom by element, heavy degree, hydrogens, charge,
    isotope and ring membership. Round r hashes an atom's previous label with
    the sorted (bond order, neighbour label) pairs of its neighbours. Every
    label of every round sets bit pmod(label, n_bits).
    """
    first = lambda a, i: F.xxhash64(
        F.lit(0), a["element"], a["degree"], a["h_count"], a["charge"], F.coalesce(a["isotope"], F.lit(0)),
        F.exists(_at("sides", i), lambda s: s["in_ring"]), a["in_aromatic_ring"])
    labels = _bonded(spellings).select("smiles", "sides", F.transform("atoms", first).alias("label0"))
    for r in range(1, radius + 1):
        last = f"label{r - 1}"
        around = lambda i: F.sort_array(F.transform(
            _at("sides", i), lambda s: F.struct(s["order"].alias("order"), _at(last, s["nbr"]).alias("nbr_label"))))
        labels = labels.withColumn(f"label{r}", F.transform(last, lambda label, i: F.xxhash64(F.lit(r), label, around(i))))
    every = F.concat(*[F.col(f"label{r}") for r in range(radius + 1)])
    bits = F.sort_array(F.array_distinct(F.transform(every, lambda label: F.pmod(label, F.lit(n_bits)).cast("int"))))
    return labels.select("smiles", bits.alias("bits")).select("smiles", "bits", F.size("bits").alias("n_bits_set"))


def requested_bits(names: Iterable[str], n_bits: int = FINGERPRINT_BITS) -> list[int]:
    """Bits that the names ``fp_<bit>`` ask for; a name that is neither one of these nor in the panel is an error."""
    bits = {f"fp_{bit}": bit for bit in range(n_bits)}
    unknown = [n for n in names if n not in bits and n not in PANEL]
    if unknown:
        raise ValueError(f"no way to compute these descriptors: {', '.join(unknown)}")
    return [bits[n] for n in names if n in bits]


def fingerprint_long(spellings: DataFrame, bits: list[int]) -> DataFrame:
    """smiles, descriptor (``fp_<bit>``) and value (1 if set, else 0) for the chosen bits."""
    values = [F.struct(F.lit(f"fp_{bit}").alias("descriptor"), F.array_contains("bits", bit).cast("double").alias("value")) for bit in bits]
    return circular_fingerprint(spellings).select("smiles", F.explode(F.array(*values)).alias("d")).select("smiles", "d.descriptor", "d.value")


def panel_per_ligand(spellings: DataFrame) -> DataFrame:
    """The six descriptors of every molecule, with its smallest spelling and how many it has.

    Descriptors come from the molecule graph, so any spelling gives the same ones and only
    the smallest is worked on. What can't be computed is null.
    """
    ligands = cut_lineage(ligand_identity(spellings).groupBy("LigandID").agg(
        F.min("smiles").alias("spelling"), F.count_distinct("smiles").alias("n_spellings")))
    # Ligands are many, though Spark takes them for few: never broadcast.
    chosen = spellings.join(ligands.select(F.col("spelling").alias("smiles")).hint("merge"), "smiles", "left_semi")
    panel = descriptor_panel(chosen).withColumnRenamed("smiles", "spelling")
    return ligands.join(panel.hint("merge"), "spelling", "left").select(
        "spelling", "n_spellings", "MolWt", "MolLogP", "NumHDonors", "NumHAcceptors", "TPSA", "NumRotatableBonds")
