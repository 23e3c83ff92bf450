"""Joint explanation features and scoring guards."""

import pytest
from pyspark.sql import functions as F
from assayflow.operators import twostage


def test_scoring_refuses_other_sequence_lengths(spark):
    fitted = twostage.TwoStageFit({"reference": "ACDE"})
    rows = spark.createDataFrame([("L1", "CCO", "ACDEF", 5.0)],
                                 "LigandID string, ligand_smiles string, site_sequence string, binding_affinity double")
    with pytest.raises(ValueError, match="reference length"):
        fitted.transform(rows, rows.select("LigandID", F.lit("MolWt").alias("descriptor"), F.lit(1.0).alias("value")))
