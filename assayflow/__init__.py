"""assayflow: Spark jobs for binding-assay tables.

Cleans and deduplicates measurements of small molecules against variants of a
protein active site, identifies molecules from their SMILES spellings, derives
ligand and mutation features, splits data without leaking compounds, trains
two-stage regressors (a per-ligand baseline plus a mutation effect), blends
models and reports metrics and feature importance. Every job is a function of
DataFrames, so Catalyst plans, prunes and distributes it.
"""

__version__ = "0.1.0"
