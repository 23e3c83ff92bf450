"""Descriptor values computed outside (long form: SMILES, descriptor, value,
computed_at), matched to assay molecules and made model-ready.

Registered spellings may differ from the assay spellings, so rows are matched by
molecule key: the registry's distinct spellings are parsed like the assays'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions.text import is_finite, strip_unicode
from assayflow.operators.molecules import spelling_keys
from assayflow.operators.ranks import medians
from assayflow.session import cut_lineage

# Names of the external service's descriptors start with this prefix.
XD_PREFIX = "xd_"


def keyed_values(values: DataFrame) -> DataFrame:
    """Descriptor rows with stripped SMILES and the LigandID of their molecule."""
    v = values.withColumn("SMILES", strip_unicode("SMILES"))
    ids = spelling_keys(v, "SMILES")
    return v.join(ids, "SMILES")


def latest_values(keyed: DataFrame) -> DataFrame:
    """Per (molecule, descriptor) the value of the latest computation; of several equally
    late ones the largest value, NULL last."""
    return keyed.groupBy("LigandID", "descriptor").agg(F.max_by("value", F.struct("computed_at", "value")).alias("value"))


def descriptor_names(values: DataFrame) -> list[str]:
    """The descriptor names present in the table (a handful)."""
    return sorted(r[0] for r in values.select("descriptor").distinct().collect())


def per_collapsed_values(collapsed: DataFrame, latest: DataFrame, names) -> DataFrame:
    """One row per collapsed row and descriptor name: the molecule's latest value
    with NaN, infinite and absent values as NULL (before imputation)."""
    return _with_values(collapsed.select("ligand_smiles", "site_sequence", "LigandID"), latest, names)


def _with_values(rows: DataFrame, latest: DataFrame, names) -> DataFrame:
    """``rows`` once per descriptor name, with ``descriptor`` and their molecule's usable ``value``.

    A molecule's few values travel together, so rows are joined before they are repeated.
    """
    own = latest.where(F.col("descriptor").isin(list(names))).groupBy("LigandID").agg(
        F.map_from_entries(F.collect_list(F.struct("descriptor", "value"))).alias("_own")
    )
    each = rows.join(own, "LigandID", "left").withColumn("descriptor", F.explode(F.array(*[F.lit(n) for n in names])))
    each = each.withColumn("value", F.try_element_at("_own", F.col("descriptor"))).drop("_own")
    return each.withColumn("value", F.when(is_finite("value"), F.col("value")))


def column_medians(collapsed: DataFrame, latest: DataFrame, names) -> DataFrame:
    """Exact median per descriptor over collapsed rows (NULLs skipped).

    Collapsed rows of one molecule share a value, so each molecule counts with its number of rows.
    """
    rows = collapsed.groupBy("LigandID").agg(F.count(F.lit(1)).alias("w"))
    values = _with_values(rows, latest, names)
    weighted = values.where(F.col("value").isNotNull()).groupBy("descriptor", "value").agg(F.sum("w").alias("w"))
    return medians(weighted, "descriptor")


def impute(values: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill NULL values with the descriptor's median (NULL when it has none).

    The median table has one row per descriptor name (a handful), so it is
    broadcast.
    """
    return values.join(F.broadcast(medians), "descriptor", "left").withColumn(
        "value", F.coalesce(F.col("value"), F.col("median"))
    ).drop("median")


def median_impute_descriptors(collapsed: DataFrame, descriptor_values: DataFrame):
    """(imputed per collapsed row and descriptor, medians)."""
    names = descriptor_names(descriptor_values)
    latest = cut_lineage(latest_values(keyed_values(descriptor_values)))
    middle = cut_lineage(column_medians(collapsed, latest, names))
    return impute(per_collapsed_values(collapsed, latest, names), middle), middle


def approx_descriptor_medians(collapsed: DataFrame, descriptor_values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact value counts and approximate medians per descriptor over collapsed rows."""
    names = descriptor_names(descriptor_values)
    raw = per_collapsed_values(collapsed, latest_values(keyed_values(descriptor_values)), names)
    return raw.groupBy("descriptor").agg(
        F.count("value").alias("n_values"),
        F.percentile_approx("value", 0.5, accuracy).alias("est_median"),
    )


def requested_descriptors(keys: DataFrame, descriptor_values: DataFrame, names=None) -> DataFrame:
    """Per valid spelling (``keys``: ligand_smiles, LigandID) and requested name: the molecule's
    latest value, NaN and infinities as NULL. A name absent from the whole table is an error."""
    present = set(descriptor_names(descriptor_values))
    wanted = [n for n in sorted(present) if n.startswith(XD_PREFIX)] if names is None else list(names)
    unknown = [n for n in wanted if n not in present]
    if unknown:
        raise ValueError(f"unknown descriptor names: {unknown}")
    latest = latest_values(keyed_values(descriptor_values))
    return _with_values(keys, latest, wanted).select(F.col("ligand_smiles").alias("smiles"), "descriptor", "value")


def descriptor_coverage(molecules: DataFrame, descriptor_values: DataFrame) -> DataFrame:
    """Per descriptor: assay molecules covered, unusable chosen values, conflicting recomputations."""
    keyed = keyed_values(descriptor_values).join(molecules.select("LigandID").distinct(), "LigandID", "left_semi")
    per_mol = keyed.groupBy("descriptor", "LigandID").agg(
        F.max_by("value", F.struct("computed_at", "value")).alias("value"),
        F.size(F.collect_set(F.struct("value"))).alias("n_values"),
    )
    inf = F.abs(F.col("value")) == F.lit(float("inf"))
    return per_mol.groupBy("descriptor").agg(
        F.count(F.lit(1)).alias("n_molecules"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(F.isnan("value")).alias("n_nan"),
        F.count_if(inf).alias("n_infinite"),
        F.count_if(F.col("n_values") > 1).alias("n_conflicts"),
    )


def upsert_descriptor_values(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge rows into a current table by (stripped SMILES, descriptor): the latest
    computed_at wins, equal latest ones fall to the largest value (NULL last).
    Re-applying the same input changes nothing."""
    incoming = updates.select(strip_unicode("SMILES").alias("SMILES"), "descriptor", "value", "computed_at")
    union = incoming if current is None else current.unionByName(incoming)
    return union.groupBy("SMILES", "descriptor").agg(
        F.max_by(F.struct("value", "computed_at"), F.struct("computed_at", "value")).alias("r")
    ).select("SMILES", "descriptor", "r.value", "r.computed_at")
