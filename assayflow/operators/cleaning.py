"""Row-level cleaning of assay measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions.text import clean_smiles, is_finite, is_number, normalize_sequence
from assayflow.sources.assays import drop_index_columns


def clean_smiles_text(assays: DataFrame) -> DataFrame:
    """measurement_id with its cleaned SMILES; one output row per input row."""
    return assays.select("measurement_id", clean_smiles("ligand_smiles").alias("smiles_clean"))


def with_clean_smiles(assays: DataFrame) -> DataFrame:
    """The assay rows with ligand_smiles replaced by its cleaned text."""
    return drop_index_columns(assays).withColumn("ligand_smiles", clean_smiles("ligand_smiles"))


def complete_rows(assays: DataFrame) -> DataFrame:
    """Rows with a cleaned SMILES, a sequence and a numeric (non-NaN) target.

    All columns are kept; infinite targets survive. The sequence text is not
    inspected here.
    """
    cleaned = with_clean_smiles(assays)
    return cleaned.filter(
        F.col("ligand_smiles").isNotNull()
        & F.col("site_sequence").isNotNull()
        & is_number("binding_affinity")
    )


# No binding constant is above this on the pKd scale: larger values are
# concentrations in nM that were typed into the pKd column.
HIGHEST_PKD = 14.0


def repair_nanomolar(assays: DataFrame) -> DataFrame:
    """Turn affinities typed in nanomolar into pKd (9 - log10 of the value).

    Every row is kept. ``original_affinity`` holds the value as given and
    ``was_nanomolar`` marks the converted ones; null, NaN, infinite and all values
    up to ``HIGHEST_PKD`` stay as they are.
    """
    given = F.col("binding_affinity")
    nanomolar = F.coalesce(is_finite("binding_affinity") & (given > HIGHEST_PKD), F.lit(False))
    return drop_index_columns(assays).select(
        "*", given.alias("original_affinity"), nanomolar.alias("was_nanomolar")
    ).withColumn("binding_affinity", F.when(nanomolar, 9 - F.log10(given)).otherwise(given))


REPAIR_NANOMOLAR_SQL = """
SELECT measurement_id, ligand_smiles, site_sequence,
       CASE WHEN isfinite(binding_affinity) AND binding_affinity > 14 THEN 9 - log10(binding_affinity)
            ELSE binding_affinity END AS binding_affinity,
       source_file, measured_at, loaded_at, binding_affinity AS original_affinity,
       coalesce(isfinite(binding_affinity) AND binding_affinity > 14, false) AS was_nanomolar
FROM assays
"""


def complete_measurements(assays: DataFrame) -> DataFrame:
    """The complete rows projected to the four modelling columns."""
    return complete_rows(assays).select("measurement_id", "ligand_smiles", "site_sequence", "binding_affinity")


def stream_clean(assays: DataFrame) -> DataFrame:
    """Cleaning used by the streaming jobs: cleaned SMILES, normalised sequence.

    Returns every row with a flag ``complete``; callers route incomplete rows to
    quarantine.
    """
    cleaned = drop_index_columns(assays).select(
        "measurement_id",
        clean_smiles("ligand_smiles").alias("ligand_smiles"),
        normalize_sequence("site_sequence").alias("site_sequence"),
        "binding_affinity",
        "source_file",
        "measured_at",
        "loaded_at",
    )
    return cleaned.withColumn(
        "complete",
        F.col("ligand_smiles").isNotNull() & F.col("site_sequence").isNotNull() & is_number("binding_affinity"),
    )
