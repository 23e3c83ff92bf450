"""Molecule-keyed jobs against DuckDB, given the molecule keys as a view.

The SQL states the cleaning, grouping and averaging; the spelling -> molecule
table comes from the library's own identity job, written to Parquet.
"""

import os
import tempfile

import pytest

from assayflow.operators import molecules
from assayflow.plans import assay_tables
from tests import oracle

CASES = [
    (assay_tables.collapse_replicates, assay_tables.COLLAPSE_REPLICATES_SQL),
    (assay_tables.dataset_profile, assay_tables.DATASET_PROFILE_SQL),
    (assay_tables.reference_sequence, assay_tables.REFERENCE_SEQUENCE_SQL),
    (assay_tables.ligand_means, assay_tables.LIGAND_MEANS_SQL),
    (assay_tables.replicate_agreement, assay_tables.REPLICATE_AGREEMENT_SQL),
    (assay_tables.export_batch_drift, assay_tables.EXPORT_BATCH_DRIFT_SQL),
    (assay_tables.position_effect_slice, assay_tables.POSITION_EFFECT_SLICE_SQL),
    (assay_tables.ligand_sequence_coverage, assay_tables.LIGAND_SEQUENCE_COVERAGE_SQL),
    (assay_tables.quarantine_invalid_smiles, assay_tables.QUARANTINE_INVALID_SMILES_SQL),
    (assay_tables.spelling_variants_per_ligand, assay_tables.SPELLING_VARIANTS_PER_LIGAND_SQL),
    (assay_tables.mutation_effect_matrix, assay_tables.MUTATION_EFFECT_MATRIX_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def keyed(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    ids = molecules.ligand_identity(molecules.spelling_table(assay_tables.assays(spark, data_dir)))
    path = tempfile.mkdtemp(prefix="ids-")
    ids.write.mode("overwrite").parquet(path)
    return data_dir, path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_with_keys(spark, keyed, job, sql):
    data_dir, ids_path = keyed
    oracle.assert_same(job(spark, data_dir), data_dir, sql, {"ligand_ids": ids_path})
