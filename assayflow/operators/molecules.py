"""Molecule jobs: parse the distinct spellings of a table into graphs, flag
invalid ones, and give every molecule one key.

Parsing runs once per **distinct** cleaned spelling (``mapInArrow`` over the
output of a ``distinct``), never per measurement; results are joined back on the
spelling. Per-spelling rows hold the atom and bond lists as arrays so the
spelling table stays one compact row per molecule; ``atoms`` and ``bonds``
explode them into long tables for the graph aggregates.
"""

from __future__ import annotations

from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from assayflow.operators.cleaning import complete_rows
from assayflow.operators.replicates import collapse
from assayflow.session import cut_lineage, ship_package

ATOM_TYPE = T.StructType([
    T.StructField("atom_index", T.IntegerType()),
    T.StructField("element", T.StringType()),
    T.StructField("aromatic", T.BooleanType()),
    T.StructField("charge", T.IntegerType()),
    T.StructField("isotope", T.IntegerType()),
    T.StructField("h_count", T.IntegerType()),
    T.StructField("degree", T.IntegerType()),
    T.StructField("ring_size", T.IntegerType()),
    T.StructField("chiral", T.StringType()),
    T.StructField("in_aromatic_ring", T.BooleanType()),
])
BOND_TYPE = T.StructType([
    T.StructField("atom_a", T.IntegerType()),
    T.StructField("atom_b", T.IntegerType()),
    T.StructField("order", T.DoubleType()),
    T.StructField("kekule_order", T.DoubleType()),
    T.StructField("in_ring", T.BooleanType()),
    T.StructField("resonance_order", T.DoubleType()),
])
SPELLING_SCHEMA = T.StructType([
    T.StructField("smiles", T.StringType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("n_components", T.IntegerType()),
    T.StructField("atoms", T.ArrayType(ATOM_TYPE)),
    T.StructField("bonds", T.ArrayType(BOND_TYPE)),
    T.StructField("adjacency", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("incident", T.ArrayType(T.ArrayType(T.IntegerType()))),
])

_ARROW_SCHEMA = to_arrow_schema(SPELLING_SCHEMA)


def _lists(values: list, items: pa.Array) -> pa.Array:
    """Lists (or None) whose items, one after another, are ``items``."""
    ends = list(accumulate((len(v) if v is not None else 0 for v in values), initial=0))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items, mask=pa.array([v is None for v in values], pa.bool_()))


def _struct_lists(values: list, kind: pa.DataType) -> pa.Array:
    columns = list(zip(*chain.from_iterable(v for v in values if v))) or [()] * kind.num_fields
    fields = list(kind)
    return _lists(values, pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields))


def _int_lists(values: list) -> pa.Array:
    inner = list(chain.from_iterable(v for v in values if v))
    return _lists(values, _lists(inner, pa.array(list(chain.from_iterable(inner)), pa.int32())))


def _describe_batches(batches):
    from assayflow.functions.smiles import molecule

    item = lambda name: _ARROW_SCHEMA.field(name).type.value_type
    for batch in batches:
        if not batch.num_rows:
            continue
        valid, reason, parts, atoms, bonds, adjacency, incident = zip(*map(molecule, batch.column(0).to_pylist()))
        columns = [
            batch.column(0), pa.array(valid, pa.bool_()), pa.array(reason, pa.string()), pa.array(parts, pa.int32()),
            _struct_lists(atoms, item("atoms")), _struct_lists(bonds, item("bonds")), _int_lists(adjacency), _int_lists(incident),
        ]
        yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)


def _distinct_spellings(df: DataFrame, column: str) -> DataFrame:
    # Parsing is CPU work per spelling: spread the distinct spellings over at
    # least as many partitions as there are cores. Dealt by the spelling itself they
    # would stay where ``distinct`` put them, in the few tasks that their bytes ask for.
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return (
        df.select(F.col(column).alias("smiles")).where(F.col("smiles").isNotNull()).distinct()
        .repartition(parts, F.xxhash64("smiles"))
    )


def describe_spellings(df: DataFrame, column: str = "ligand_smiles") -> DataFrame:
    """One row per distinct non-null spelling of ``column``: validity, reason,
    components, atoms, bonds, and each atom's neighbours and bonds (checkpointed)."""
    ship_package(df.sparkSession)
    # Atom, bond and descriptor jobs each read this table several
    # times; checkpointing it runs the parser once per spelling.
    return cut_lineage(_distinct_spellings(df, column).mapInArrow(_describe_batches, SPELLING_SCHEMA))


# Tasks that share the rows of one spelling in a join.
SPELLING_SPREAD = 16


def join_spellings(rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """Inner join of measurements with a table of one row per ``ligand_smiles``.

    The control compound is in a tenth of all rows. Every spelling is repeated
    ``SPELLING_SPREAD`` times and its measurements are dealt over the copies, so no
    task gets all rows of one spelling.
    """
    part = F.pmod(F.xxhash64("measurement_id", "site_sequence"), F.lit(SPELLING_SPREAD)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.lit(SPELLING_SPREAD - 1)))
    return rows.withColumn("_part", part).join(spellings.withColumn("_part", copies), ["ligand_smiles", "_part"]).drop("_part")


def spelling_table(assays: DataFrame) -> DataFrame:
    """Described spellings of the complete rows of an assay table."""
    return describe_spellings(complete_rows(assays))


def atoms(spellings: DataFrame, as_written: bool = True) -> DataFrame:
    """Atom table of the valid spellings: one row per spelling and atom. ``aromatic`` tells
    lower-case atoms, or those in aromatic rings whatever the spelling."""
    aromatic = F.col("a.aromatic" if as_written else "a.in_aromatic_ring").alias("aromatic")
    return (
        spellings.where("valid")
        .select("smiles", F.explode("atoms").alias("a"))
        .select("smiles", "a.atom_index", "a.element", aromatic, "a.charge", "a.isotope", "a.h_count", "a.degree")
    )


def bonds(spellings: DataFrame, with_kekule: bool = False, as_written: bool = True) -> DataFrame:
    """Bond table of the valid spellings: one row per spelling and bond, atom_a < atom_b.
    ``order`` follows the text, or is 1.5 just for bonds of aromatic rings."""
    order = F.col("b.order" if as_written else "b.resonance_order").alias("order")
    cols = ["smiles", "b.atom_a", "b.atom_b", order, "b.in_ring"]
    if with_kekule:
        cols.insert(4, "b.kekule_order")
    return (
        spellings.where("valid")
        .select("smiles", F.explode("bonds").alias("b"))
        .select(*cols)
    )


def rejected_spellings(spellings: DataFrame) -> DataFrame:
    return spellings.where(~F.col("valid")).select("smiles", "reason")


def _key_batch(smiles: pa.Array, sizes: np.ndarray, element: pa.Array, charge, isotope, h_count, ring_size, chiral: pa.Array,
               degree: np.ndarray, neighbour) -> pa.RecordBatch:
    from assayflow.functions.ligand_keys import ligand_keys

    numbers = [np.asarray(c, np.int64) for c in (charge, isotope, h_count, ring_size)]
    keys = ligand_keys(sizes, element, *numbers, chiral, degree, np.asarray(neighbour, np.int64))
    return pa.RecordBatch.from_arrays([smiles, pa.array(keys, pa.string())], ["smiles", "LigandID"])


def _keys_of_graphs(batches):
    for batch in batches:
        lists = {name: batch[name].flatten() for name in batch.schema.names if name != "smiles"}
        yield _key_batch(
            batch["smiles"], pc.list_value_length(batch["element"]).to_numpy(), lists["element"], lists["charge"],
            lists["isotope"].fill_null(-1), lists["h_count"], lists["ring_size"], lists["chiral"],
            pc.list_value_length(lists["adjacency"]).to_numpy(), lists["adjacency"].flatten(),
        )


def _keys_of_texts(batches):
    from assayflow.functions.smiles import key_graph

    for batch in batches:
        graphs = [(text, graph) for text in batch.column(0).to_pylist() if (graph := key_graph(text))]
        if not graphs:
            continue
        columns = [list(chain.from_iterable(c)) for c in zip(*(graph for _, graph in graphs))]
        element, charge, isotope, h_count, ring_size, chiral, adjacency = columns
        yield _key_batch(
            pa.array([text for text, _ in graphs], pa.string()), np.array([len(graph[0]) for _, graph in graphs]),
            pa.array(element, pa.string()), charge, isotope, h_count, ring_size, pa.array(chiral, pa.string()),
            np.fromiter(map(len, adjacency), np.int64, len(adjacency)), list(chain.from_iterable(adjacency)),
        )


def ligand_identity(spellings: DataFrame) -> DataFrame:
    """smiles -> LigandID for the valid spellings, by colour refinement (``functions.ligand_keys``).

    Molecules are independent: there is no shuffle, and a batch's molecules are refined together.
    """
    ship_package(spellings.sparkSession)
    fields = [F.col(f"atoms.{name}").alias(name) for name in ("element", "charge", "isotope", "h_count", "ring_size", "chiral")]
    return spellings.where("valid").select("smiles", *fields, "adjacency").mapInArrow(_keys_of_graphs, "smiles string, LigandID string")


def spelling_keys(df: DataFrame, column: str = "ligand_smiles") -> DataFrame:
    """Checkpointed ``column`` -> LigandID of its distinct valid spellings.

    The keys are those of ``ligand_identity``. Atoms and bonds stay in the task that
    reads the text, so only the keys are written.
    """
    ship_package(df.sparkSession)
    return cut_lineage(_distinct_spellings(df, column).mapInArrow(_keys_of_texts, "smiles string, LigandID string")).withColumnRenamed("smiles", column)


def assay_keys(assays: DataFrame) -> DataFrame:
    """ligand_smiles -> LigandID of the complete rows' valid spellings."""
    return spelling_keys(complete_rows(assays))


def usable_rows(assays: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Complete assay rows whose cleaned SMILES is a valid molecule, with LigandID.

    ``keys`` takes the rows' ``assay_keys`` where they are known already.
    """
    return join_spellings(complete_rows(assays), keys or assay_keys(assays))


def collapsed_rows(assays: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Usable rows with replicates averaged, keyed by LigandID.

    Replicates are merged before anything is joined, and partly before the first
    shuffle, so a compound measured in a tenth of all rows costs a row per task.
    """
    return collapse(complete_rows(assays)).join(keys or assay_keys(assays), "ligand_smiles")


def quarantine_invalid_smiles(assays: DataFrame) -> DataFrame:
    """Distinct invalid cleaned SMILES of complete rows with how many rows they drop."""
    counts = complete_rows(assays).groupBy("ligand_smiles").agg(F.count(F.lit(1)).alias("n_rows"))
    bad = rejected_spellings(describe_spellings(counts)).select("smiles")
    return counts.withColumnRenamed("ligand_smiles", "smiles").join(bad, "smiles")


def quarantined_rows(assays: DataFrame) -> DataFrame:
    """The complete rows that an invalid SMILES removes, with the reason."""
    rows = complete_rows(assays)
    return join_spellings(rows, rejected_spellings(describe_spellings(rows)).withColumnRenamed("smiles", "ligand_smiles"))


def write_quarantine(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def spelling_variants_per_ligand(assays: DataFrame) -> DataFrame:
    """Per molecule: smallest spelling, distinct spellings (count and sorted list), rows."""
    return (
        usable_rows(assays)
        .groupBy("LigandID")
        .agg(
            F.min("ligand_smiles").alias("spelling"),
            F.count_distinct("ligand_smiles").alias("n_spellings"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_set("ligand_smiles")).alias("spellings"),
        )
        .select("spelling", "n_spellings", "n_rows", "spellings")
    )


# Standard atomic weights, in thousandths so sums are exact integers: spellings
# of one molecule then add up to the same weight whatever their atom order.
ATOMIC_WEIGHT_MILLI = {
    "H": 1008, "B": 10810, "C": 12011, "N": 14007, "O": 15999, "F": 18998, "P": 30974,
    "S": 32065, "Cl": 35453, "Br": 79904, "I": 126904,
}
# Masses of isotopes written explicitly, in thousandths (deuterium, tritium, carbon-13).
ISOTOPE_MASS_MILLI = {("H", 2): 2014, ("H", 3): 3016, ("C", 13): 13003, ("N", 15): 15000}


def _literal_map(d: dict) -> F.Column:
    items = []
    for k, v in d.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def atom_weight_milli() -> F.Column:
    """Weight of an atom (element, isotope, h_count) with its hydrogens, in thousandths."""
    iso_keys = _literal_map({f"{e}{m}": w for (e, m), w in ISOTOPE_MASS_MILLI.items()})
    own = F.coalesce(
        F.try_element_at(iso_keys, F.concat(F.col("element"), F.col("isotope").cast("string"))),
        F.when(F.col("isotope").isNotNull(), F.col("isotope") * 1000),
        F.try_element_at(_literal_map(ATOMIC_WEIGHT_MILLI), F.col("element")),
    )
    return (own + F.col("h_count") * ATOMIC_WEIGHT_MILLI["H"]).cast("long")


def molecular_weight(spellings: DataFrame) -> DataFrame:
    """Average molecular weight, heavy atoms, H-bond donors and ring count per spelling."""
    rings = (F.size("bonds") - F.size("atoms") + F.col("n_components")).cast("int")
    per_atom = (
        spellings.where("valid").select("smiles", rings.alias("rings"), F.explode("atoms").alias("a"))
        .select("smiles", "rings", "a.element", "a.isotope", "a.h_count")
    )
    return per_atom.groupBy("smiles").agg(
        (F.sum(atom_weight_milli()) / F.lit(1000.0)).alias("mol_wt"),
        F.count_if(F.col("element") != "H").cast("int").alias("heavy_atoms"),
        F.count_if(F.col("element").isin("N", "O") & (F.col("h_count") > 0)).cast("int").alias("h_donors"),
        F.max("rings").alias("ring_count"),
    )
