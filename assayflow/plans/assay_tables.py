"""Jobs over the raw assay table: each takes (spark, data_dir) and returns a
DataFrame. They read the table with its declared schema and compose the
operators; Catalyst prunes the columns each job needs down to the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions.text import normalize_sequence
from assayflow.operators import analytics, cleaning, encoding, molecules, replicates, splits
from assayflow.sources import assays as assay_source
from assayflow.session import cut_lineage, scratch_path
from assayflow.sources.tables import read_table


def assays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assays")


def usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with a valid SMILES, keyed by LigandID."""
    return molecules.usable_rows(assays(spark, data_dir))


def collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecules.collapsed_rows(assays(spark, data_dir))


def stored_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed rows for jobs that read them more than once (checkpointed)."""
    return cut_lineage(collapsed(spark, data_dir))


def load_assays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row, index columns dropped, required columns checked, target typed."""
    raw = assay_source.read_assays(spark, f"{data_dir.rstrip('/')}/assays.parquet")
    return assay_source.load_assays(raw)


def clean_smiles_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_smiles_text(assays(spark, data_dir))


def complete_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.complete_measurements(assays(spark, data_dir))


def repair_nanomolar_affinities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement with nanomolar concentrations turned into pKd."""
    return cleaning.repair_nanomolar(assays(spark, data_dir))


def deduplicate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return assay_source.deduplicate_measurements(assays(spark, data_dir))


def quarantine_invalid_smiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invalid spellings with the rows they drop; the rejected rows are written to ``out_dir``/rows."""
    a = assays(spark, data_dir)
    molecules.write_quarantine(molecules.quarantined_rows(a), f"{out_dir or scratch_path(spark, 'quarantine')}/rows")
    return molecules.quarantine_invalid_smiles(a)


def validate_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check row of the usable rows' sequences; the job fails when it is not valid."""
    check = encoding.validate_sequences(usable(spark, data_dir))
    encoding.require_valid_sequences(check)
    return check


def collapse_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return collapsed(spark, data_dir).select("ligand_smiles", "site_sequence", "binding_affinity", "n_replicates")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return replicates.dataset_profile(usable(spark, data_dir))


def reference_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return replicates.reference_sequence(collapsed(spark, data_dir))


def ligand_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return replicates.ligand_means(collapsed(spark, data_dir)).select(
        "spelling", "mean_affinity", "n_collapsed", "n_spellings"
    )


def delta_encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    c = stored_collapsed(spark, data_dir)
    ref = replicates.reference_value(c)
    return encoding.delta_encode(encoding.distinct_sequences(c), ref)


def absolute_encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.absolute_encode(encoding.distinct_sequences(collapsed(spark, data_dir)))


def position_effect_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which active-site positions move binding the most, relative to each ligand's mean."""
    c = stored_collapsed(spark, data_dir)
    ref = replicates.reference_value(c)
    return analytics.position_effects(c, ref)


def mutation_effect_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    c = stored_collapsed(spark, data_dir)
    return analytics.mutation_effect_matrix(c, replicates.reference_value(c))


def replicate_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return replicates.replicate_agreement(usable(spark, data_dir))


def export_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.export_batch_drift(usable(spark, data_dir))


def ligand_sequence_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    c = stored_collapsed(spark, data_dir)
    return replicates.ligand_sequence_coverage(c, replicates.reference_value(c))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_arrival_report(assays(spark, data_dir))


def approx_distinct_ligands(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_ligands(cleaning.complete_rows(assays(spark, data_dir)))


def approx_affinity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_affinity_quantiles(cleaning.complete_rows(assays(spark, data_dir)))


def ligand_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.group_split(stored_collapsed(spark, data_dir)).select("ligand_smiles", "site_sequence", "split")


def stage_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    train = splits.group_split(stored_collapsed(spark, data_dir)).where(F.col("split") == "train")
    return splits.stage_validation_split(train).select("ligand_smiles", "site_sequence", "stage_a_role", "stage_b_role")


def mlp_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    train = splits.group_split(stored_collapsed(spark, data_dir)).where(F.col("split") == "train")
    return splits.mlp_validation_split(train)


def sample_rows_for_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = usable(spark, data_dir).select("measurement_id", "ligand_smiles", "site_sequence", "binding_affinity")
    return splits.sample_rows(rows, 400, 42)


def _spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecules.spelling_table(assays(spark, data_dir))


def parse_molecule_atoms(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Atom table of the valid spellings; rejected spellings go to ``out_dir``/rows with their reason."""
    spellings = _spellings(spark, data_dir)
    molecules.rejected_spellings(spellings).write.parquet(f"{out_dir or scratch_path(spark, 'rejected_spellings')}/rows")
    return molecules.atoms(spellings)


def parse_molecule_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecules.bonds(_spellings(spark, data_dir))


def ligand_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecules.ligand_identity(_spellings(spark, data_dir))


def spelling_variants_per_ligand(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecules.spelling_variants_per_ligand(assays(spark, data_dir))


def molecular_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecules.molecular_weight(_spellings(spark, data_dir))


def normalised_sequences(df: DataFrame) -> DataFrame:
    return df.select(normalize_sequence("site_sequence").alias("sequence")).distinct()


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return. The whitespace class matches Java's Unicode \s: ASCII
# whitespace, U+0085 and the Unicode separators (\pZ).
_EDGE = r"'^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$'"
_CLEAN = (
    f"CASE WHEN lower(regexp_replace(ligand_smiles, {_EDGE}, '', 'g')) IN ('', 'nan', 'none', 'null') THEN NULL "
    f"ELSE regexp_replace(ligand_smiles, {_EDGE}, '', 'g') END"
)

CLEAN_SMILES_TEXT_SQL = f"SELECT measurement_id, {_CLEAN} AS smiles_clean FROM assays"

COMPLETE_MEASUREMENTS_SQL = f"""
SELECT measurement_id, ligand_smiles, site_sequence, binding_affinity FROM (
  SELECT measurement_id, {_CLEAN} AS ligand_smiles, site_sequence, binding_affinity FROM assays
) WHERE ligand_smiles IS NOT NULL AND site_sequence IS NOT NULL
  AND (isfinite(binding_affinity) OR isinf(binding_affinity))
"""

DEDUPLICATE_MEASUREMENTS_SQL = """
SELECT DISTINCT ON (measurement_id)
  measurement_id, ligand_smiles, site_sequence, binding_affinity, source_file, measured_at, loaded_at
FROM assays
"""

LOAD_ASSAYS_SQL = """
SELECT measurement_id, ligand_smiles, site_sequence, binding_affinity, source_file, measured_at, loaded_at FROM assays
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH once AS (SELECT DISTINCT ON (measurement_id) measured_at, loaded_at FROM assays)
SELECT CAST(date_trunc('month', measured_at) AS DATE) AS month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(measured_at) > 7 * 86400000000) AS n_late,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(measured_at)) / 3600000000) AS BIGINT) AS max_lag_hours
FROM once GROUP BY 1
"""


def control_compound_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly quality-control chart of the control compound on the reference sequence."""
    a = assays(spark, data_dir)
    keys = molecules.assay_keys(a)
    reference = replicates.reference_value(molecules.collapsed_rows(a, keys))
    return analytics.control_compound_trend(molecules.usable_rows(a, keys), reference)


def sequence_variant_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active-site variant with its substitutions and how widely it was measured."""
    c = stored_collapsed(spark, data_dir)
    return analytics.sequence_variant_catalog(c, replicates.reference_value(c))

# Reference SQL for jobs keyed by molecule. Besides the tables, these read a
# view ligand_ids(smiles, LigandID) of valid cleaned spellings and their
# molecule keys, so they state the aggregation, not the molecule parsing.
_USABLE = f"""
  WITH c AS (
    SELECT measurement_id, {_CLEAN} AS ligand_smiles, site_sequence, binding_affinity, source_file, measured_at
    FROM assays
  )
  SELECT c.*, i.LigandID FROM c JOIN ligand_ids i ON i.smiles = c.ligand_smiles
  WHERE c.site_sequence IS NOT NULL AND (isfinite(c.binding_affinity) OR isinf(c.binding_affinity))
"""
_COLLAPSED = f"""
  SELECT ligand_smiles, site_sequence, any_value(LigandID) AS LigandID, avg(binding_affinity) AS binding_affinity,
         count(*) AS n_replicates
  FROM ({_USABLE}) GROUP BY ligand_smiles, site_sequence
"""

COLLAPSE_REPLICATES_SQL = f"SELECT ligand_smiles, site_sequence, binding_affinity, n_replicates FROM ({_COLLAPSED})"

DATASET_PROFILE_SQL = f"""
SELECT 'rows' AS stage, count(*) AS n_rows, count(DISTINCT LigandID) AS n_ligands,
       count(DISTINCT site_sequence) AS n_sequences FROM ({_USABLE})
UNION ALL
SELECT 'collapsed', count(*), count(DISTINCT LigandID), count(DISTINCT site_sequence) FROM ({_COLLAPSED})
"""

REFERENCE_SEQUENCE_SQL = rf"""
SELECT site_sequence AS ref_seq,
       upper(regexp_replace(site_sequence, '^[\t\n\x0B\f\r\x{{85}}\pZ]+|[\t\n\x0B\f\r\x{{85}}\pZ]+$', '', 'g'))
         AS ref_seq_normalised,
       count(*) AS n_rows
FROM ({_COLLAPSED}) GROUP BY site_sequence ORDER BY n_rows DESC, site_sequence COLLATE "C" LIMIT 1
"""

LIGAND_MEANS_SQL = f"""
SELECT min(ligand_smiles COLLATE "C") AS spelling, avg(binding_affinity) AS mean_affinity, count(*) AS n_collapsed,
       count(DISTINCT ligand_smiles) AS n_spellings
FROM ({_COLLAPSED}) GROUP BY LigandID
"""

REPLICATE_AGREEMENT_SQL = f"""
SELECT ligand_smiles, site_sequence, count(*) AS n_replicates, avg(binding_affinity) AS mean,
       stddev_pop(binding_affinity) AS std_pop, max(binding_affinity) - min(binding_affinity) AS spread
FROM ({_USABLE}) WHERE isfinite(binding_affinity)
GROUP BY ligand_smiles, site_sequence HAVING count(*) >= 2
"""

EXPORT_BATCH_DRIFT_SQL = f"""
WITH u AS (SELECT DISTINCT ON (measurement_id) * FROM ({_USABLE}) WHERE isfinite(binding_affinity)),
m AS (SELECT LigandID, avg(binding_affinity) AS mol_mean FROM u GROUP BY LigandID)
SELECT source_file, count(*) AS n_rows, avg(binding_affinity - mol_mean) AS mean_offset,
       min(measured_at) AS first_measured, max(measured_at) AS last_measured
FROM u JOIN m USING (LigandID) GROUP BY source_file
"""

_NORM_SEQ = r"upper(regexp_replace(site_sequence, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'))"
_REFERENCE = f"(SELECT ref_seq_normalised FROM ({REFERENCE_SEQUENCE_SQL}))"

POSITION_EFFECT_SLICE_SQL = f"""
WITH f AS (SELECT LigandID, {_NORM_SEQ} AS seq, binding_affinity FROM ({_COLLAPSED}) WHERE isfinite(binding_affinity)),
m AS (SELECT LigandID, avg(binding_affinity) AS mean_affinity FROM f GROUP BY LigandID),
r AS (SELECT f.seq, f.binding_affinity - m.mean_affinity AS effect FROM f JOIN m USING (LigandID)
      WHERE f.seq <> {_REFERENCE}),
d AS (SELECT effect, p FROM r, range(1, length(r.seq) + 1) t(p)
      WHERE substr(r.seq, p, 1) IS DISTINCT FROM substr({_REFERENCE}, p, 1) OR p > length({_REFERENCE}))
SELECT CAST(p AS INTEGER) AS position, count(*) AS n_rows, avg(effect) AS mean_effect FROM d GROUP BY p
"""

LIGAND_SEQUENCE_COVERAGE_SQL = f"""
SELECT min(ligand_smiles COLLATE "C") AS spelling, count(DISTINCT {_NORM_SEQ}) AS n_sequences,
       bool_or({_NORM_SEQ} = {_REFERENCE}) AS has_reference,
       min(binding_affinity) AS min_affinity, max(binding_affinity) AS max_affinity
FROM ({_COLLAPSED}) GROUP BY LigandID
"""

_COMPLETE = f"""
  SELECT measurement_id, {_CLEAN} AS ligand_smiles, site_sequence, binding_affinity FROM assays
"""

QUARANTINE_INVALID_SMILES_SQL = f"""
SELECT ligand_smiles AS smiles, count(*) AS n_rows
FROM ({_COMPLETE}) c
WHERE ligand_smiles IS NOT NULL AND site_sequence IS NOT NULL
  AND (isfinite(binding_affinity) OR isinf(binding_affinity))
  AND ligand_smiles NOT IN (SELECT smiles FROM ligand_ids)
GROUP BY ligand_smiles
"""

SPELLING_VARIANTS_PER_LIGAND_SQL = f"""
SELECT min(ligand_smiles COLLATE "C") AS spelling, count(DISTINCT ligand_smiles) AS n_spellings, count(*) AS n_rows,
       list_sort(list_distinct(list(ligand_smiles))) AS spellings
FROM ({_USABLE}) GROUP BY LigandID
"""

MUTATION_EFFECT_MATRIX_SQL = f"""
WITH f AS (SELECT LigandID, {_NORM_SEQ} AS seq, binding_affinity FROM ({_COLLAPSED}) WHERE isfinite(binding_affinity)),
per AS (SELECT LigandID, seq, avg(binding_affinity) AS aff FROM f GROUP BY LigandID, seq),
ref AS (SELECT LigandID, aff AS ref_aff FROM per WHERE seq = {_REFERENCE}),
diff AS (
  SELECT s.seq, p AS position, substr({_REFERENCE}, p, 1) AS from_residue, substr(s.seq, p, 1) AS to_residue
  FROM (SELECT DISTINCT seq FROM per WHERE length(seq) = length({_REFERENCE})) s, range(1, length(s.seq) + 1) t(p)
  WHERE substr(s.seq, p, 1) <> substr({_REFERENCE}, p, 1)
),
single AS (SELECT seq, any_value(position) AS position, any_value(from_residue) AS from_residue,
                  any_value(to_residue) AS to_residue FROM diff GROUP BY seq HAVING count(*) = 1)
SELECT CAST(position AS INTEGER) AS position, from_residue, to_residue, count(*) AS n_ligands,
       avg(aff - ref_aff) AS mean_delta
FROM per JOIN single USING (seq) JOIN ref USING (LigandID)
GROUP BY position, from_residue, to_residue
"""
