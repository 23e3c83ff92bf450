"""Two-stage affinity model: a per-ligand baseline plus a mutation effect.

Stage A predicts a ligand's mean affinity from its descriptors; Stage B
predicts what is left (affinity minus Stage A's prediction for the ligand)
from the sequence's per-position change flags and residue-property
differences against the reference sequence. The prediction of a row is the
sum of both parts.

Both stages depend on one dimension only (ligand, sequence), so the work is:

1. prepare: clean, identify molecules, collapse replicates, hold out ligands;
2. build *unit* tables with Spark: one row per ligand (Stage A) and one row
   per sequence (Stage B) with sufficient statistics of the rows behind it;
3. fit each stage's learner on its unit table: trees on exact bins found with Spark,
   the neural learner over a set number of shards;
4. score the ligand and sequence dimensions and join the parts back to rows.

Medians, kept features, scalers, the reference sequence and both fitted
stages are stored together, so scoring new rows repeats the preprocessing.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from dataclasses import asdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayflow.functions.metrics import finalize, metric_aggs
from assayflow.functions.residues import feature_names_delta
from assayflow.functions.text import is_finite, normalize_sequence
from assayflow.learners.boosting import PRESETS, BoostParams
from assayflow.learners.forest import ForestParams, bootstrap_draws
from assayflow.learners.mlp import MLPParams
from assayflow.learners.spark_mlp import fit_mlp_spark
from assayflow.learners.spark_trees import fit_boosted_spark, fit_forest_spark, spark_bin_edges
from assayflow.operators import descriptors, encoding, external, molecules, ranks, replicates, splits
from assayflow.session import cut_lineage, ship_package
from assayflow.sources.assays import load_assays

# Trees of a unit table with at most so many cells (units x features) grow in one task's memory,
# those of a larger one from Spark aggregates. Both start from the same bins and choose the same
# splits, so the setting changes the time a fit takes, not its model.
LOCAL_FIT_MAX_CELLS = 50_000_000

TEST_SHARE = 0.10
VALID_SHARE = 0.15
SEED = 42
MAX_DESCRIPTORS = 20
BOOSTED = ("depthwise", "leafwise", "symmetric")
LEARNERS = BOOSTED + ("forest", "mlp")

PREDICTION_COLUMNS = [
    "SMILES", "ActiveSiteSeq", "LigandID", "y_test", "y_pred", "pred_baseline_ligand", "pred_residual_mutation",
]


# ------------------------------------------------------------------ preparation


def prepare_training_set(assays: DataFrame, share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """LigandID, ligand_smiles, site_sequence, binding_affinity, split.

    Rows are cleaned, rows with an invalid SMILES are dropped, sequences are
    validated (the job fails on mixed lengths or unknown letters), replicates
    are averaged per (cleaned SMILES, raw sequence) and ceil(share x molecules)
    whole molecules are held out as 'test'.
    """
    collapsed = cut_lineage(molecules.collapsed_rows(load_assays(assays)))
    encoding.require_valid_sequences(encoding.validate_sequences(collapsed))
    return splits.group_split(collapsed, share, seed).select(
        "LigandID", "ligand_smiles", "site_sequence", "binding_affinity", "split"
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new path and return it read back (cuts lineage,
    survives lost executors). An existing path is an error, never replaced."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def panel_descriptors(prepared: DataFrame, names: Iterable[str] = descriptors.PANEL) -> DataFrame:
    """LigandID, descriptor, value of every molecule, computed from its smallest spelling.

    ``names`` are descriptors of the panel or fingerprint bits (``fp_<bit>``). Only what they
    ask for is computed; any other name is an error.
    """
    names = list(names)
    bits = descriptors.requested_bits(names)
    spellings = molecules.describe_spellings(prepared.select("ligand_smiles").distinct())
    first = cut_lineage(molecules.ligand_identity(spellings).groupBy("LigandID").agg(F.min("smiles").alias("smiles")))
    # One row per molecule, which Spark takes for few: never broadcast.
    chosen = spellings.join(first.hint("merge"), "smiles", "left_semi")
    parts = []
    if len(bits) < len(names):
        parts.append(descriptors.panel_long(descriptors.descriptor_panel(chosen)).where(F.col("descriptor").isin(names)))
    if bits:
        parts.append(descriptors.fingerprint_long(chosen, bits))
    return reduce(DataFrame.unionByName, parts).join(first.hint("merge"), "smiles").select("LigandID", "descriptor", "value")


def external_descriptors(descriptor_values: DataFrame) -> DataFrame:
    """LigandID, descriptor, value from an external descriptor table (latest computation wins)."""
    return external.latest_values(external.keyed_values(descriptor_values))


# ------------------------------------------------------------------ features


def ligand_medians(prepared: DataFrame, features: DataFrame, names: list[str]) -> dict:
    """Median of each descriptor over collapsed rows (each collapsed row counts once).

    Values are reduced to (descriptor, value, rows) first.
    """
    rows_per_ligand = prepared.groupBy("LigandID").agg(F.count(F.lit(1)).alias("w"))
    vals = _ligand_values(prepared, features, names).join(rows_per_ligand, "LigandID")
    weighted = vals.where(F.col("value").isNotNull()).groupBy("descriptor", "value").agg(F.sum("w").alias("w"))
    med = ranks.medians(weighted, "descriptor").collect()
    found = {r["descriptor"]: r["median"] for r in med}
    return {n: found.get(n) for n in names}


def _ligand_values(prepared: DataFrame, features: DataFrame, names: list[str]) -> DataFrame:
    ligands = prepared.select("LigandID").distinct()
    grid = ligands.select("LigandID", F.explode(F.array(*[F.lit(n) for n in names])).alias("descriptor"))
    return grid.join(features, ["LigandID", "descriptor"], "left").select(
        "LigandID", "descriptor", F.when(is_finite("value"), F.col("value")).alias("value")
    )


def leak_free_features(prepared: DataFrame, features: DataFrame, names: list[str]) -> tuple[DataFrame, dict]:
    """Descriptors and sequence deltas of all ``prepared`` rows, and what was learned for them.

    Medians that replace unusable descriptor values, and the reference sequence, come from
    rows whose split is 'train'. Scoring needs the same ``reference`` and ``medians``.
    """
    train = prepared.where("split = 'train'")
    learned = {"reference": replicates.reference_value(train), "medians": ligand_medians(train, features, names)}
    ligands = ligand_matrix(prepared, features, names, learned["medians"])
    deltas = sequence_matrix(prepared, learned["reference"]).withColumnRenamed("x", "deltas")
    rows = prepared.withColumn("sequence", normalize_sequence("site_sequence")).join(ligands, "LigandID").join(deltas, "sequence")
    values = [F.col("x")[i].alias(n) for i, n in enumerate(names)]
    return rows.select(
        "ligand_smiles", "site_sequence", "split", "binding_affinity", F.lit(learned["reference"]).alias("ref_seq"), *values, "deltas"), learned


def ligand_matrix(prepared: DataFrame, features: DataFrame, names: list[str], medians: dict) -> DataFrame:
    """LigandID, x (imputed descriptor values in ``names`` order)."""
    vals = _ligand_values(prepared, features, names)
    wide = vals.groupBy("LigandID").agg(
        *[F.max(F.when(F.col("descriptor") == n, F.col("value"))).alias(f"_v{i}") for i, n in enumerate(names)]
    )
    x = F.array(*[
        F.coalesce(F.col(f"_v{i}"), F.lit(medians.get(n)).cast("double")) for i, n in enumerate(names)
    ])
    return wide.select("LigandID", x.alias("x"))


def sequence_matrix(prepared: DataFrame, reference: str) -> DataFrame:
    """sequence (normalised), x (5L delta features against the reference)."""
    seqs = encoding.distinct_sequences(prepared)
    return encoding.delta_vectors(seqs, reference)


def non_constant(matrix: DataFrame, width: int) -> list[int]:
    """Indices of features taking two or more distinct non-null values."""
    if width == 0:
        return []
    row = matrix.agg(
        *[F.count_distinct(F.col("x")[i]).alias(f"d{i}") for i in range(width)]
    ).first()
    return [i for i in range(width) if row is not None and row[f"d{i}"] >= 2]


def select_features(col: str, kept: list[int]) -> Column:
    return F.array(*[F.col(col)[i] for i in kept]) if kept else F.array().cast("array<double>")


def scaler(matrix: DataFrame, weight: str | None = None) -> tuple[list[float], list[float]]:
    """Per-feature mean and population deviation over the rows of ``matrix``
    (optionally weighted by a row-count column)."""
    width = len(matrix.select("x").first()[0])
    w = F.col(weight) if weight else F.lit(1.0)
    aggs = []
    for i in range(width):
        xi = F.col("x")[i]
        aggs += [F.sum(w * xi).alias(f"s{i}"), F.sum(w * xi * xi).alias(f"q{i}")]
    row = matrix.agg(F.sum(w).alias("n"), *aggs).first()
    n = row["n"]
    means = [row[f"s{i}"] / n for i in range(width)]
    stds = [math.sqrt(max(row[f"q{i}"] / n - means[i] ** 2, 0.0)) for i in range(width)]
    return means, [s if s > 0 else 1.0 for s in stds]


def standardized(col: str, means: list[float], stds: list[float]) -> Column:
    return F.array(*[(F.col(col)[i] - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(zip(means, stds))])


# ------------------------------------------------------------------ fitting in a task


def _arrays(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy().astype(np.float64)


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    """Lists of equal length as the rows of a matrix; null parts are NaN."""
    if not table.num_rows:
        return np.zeros((0, 0))
    parts = [c.flatten().to_numpy(zero_copy_only=False) for c in table.column(name).chunks]
    return np.concatenate(parts).astype(np.float64, copy=False).reshape(table.num_rows, -1)


def _fit_task(kind: str, params: dict, edges: list):
    def run(batches):
        from assayflow.learners.boosting import BoostParams, fit_boosted
        from assayflow.learners.forest import ForestParams, fit_forest

        table = pa.Table.from_batches(list(batches))
        x = _matrix(table, "x")
        if kind == "boosted":
            stats = {k: _arrays(table, k) for k in ("n_fit", "s_fit", "ss_fit", "n_val", "s_val", "ss_val")}
            model = fit_boosted(x, stats, BoostParams(**params), edges)
        else:
            model = fit_forest(x, _matrix(table, "w"), _matrix(table, "s"), _matrix(table, "c"), ForestParams(**params), edges)
        yield pa.RecordBatch.from_pydict({"model": [json.dumps(model)]})

    return run


def fit_units(units: DataFrame, kind: str, params: dict, n_features: int) -> dict:
    """Fit one learner on a unit table; the model does not depend on ``LOCAL_FIT_MAX_CELLS``."""
    if kind == "mlp":
        return fit_mlp_spark(units, n_features, MLPParams(**params))
    units = cut_lineage(units)
    n = units.count()
    if n == 0:
        raise ValueError("no training units: nothing to fit")
    if kind == "boosted":
        settings, fit, cells = BoostParams(**params), fit_boosted_spark, n * n_features
        drawn = units.where("n_fit > 0")
    else:
        settings, fit = ForestParams(**params), fit_forest_spark
        cells = n * n_features * settings.n_trees
        drawn = units.where(F.exists("w", lambda w: w > 0))
    edges = spark_bin_edges(drawn, n_features, settings.max_bins)
    if cells > LOCAL_FIT_MAX_CELLS:
        return fit(units, n_features, settings, edges)
    ship_package(units.sparkSession)
    out = units.coalesce(1).mapInArrow(_fit_task(kind, params, edges), "model string").collect()
    return json.loads(out[0]["model"])


def predict_column(df: DataFrame, x_col: str, model: dict, out: str) -> DataFrame:
    """Add ``out``: the model's prediction for the feature array ``x_col``,
    computed in Arrow batches with the model broadcast once."""
    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(json.dumps(model))
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])

    def run(batches):
        from assayflow.learners.boosting import predict_model
        from assayflow.learners.mlp import predict_mlp

        m = json.loads(bc.value)
        for batch in batches:
            xs = batch.column(batch.schema.get_field_index(x_col)).to_pylist()
            if len(xs) == 0:
                pred = np.zeros(0)
            else:
                x = np.asarray(xs, dtype=np.float64).reshape(len(xs), -1)
                pred = predict_mlp(m, x) if m["kind"] == "mlp" else predict_model(m, x)
            yield pa.RecordBatch.from_arrays(list(batch.columns) + [pa.array(pred, pa.float64())],
                                             schema=batch.schema.append(pa.field(out, pa.float64())))

    return df.mapInArrow(run, schema)


# ------------------------------------------------------------------ unit tables


def boosted_units(rows: DataFrame, unit_col: str, target: str, valid: str) -> DataFrame:
    """Per unit: x and (n, s, ss) of fitting and validation rows."""
    y = F.col(target)
    v = F.col(valid)
    return rows.groupBy(unit_col).agg(
        F.first("x").alias("x"),
        F.sum(F.when(~v, 1.0).otherwise(0.0)).alias("n_fit"),
        F.sum(F.when(~v, y).otherwise(0.0)).alias("s_fit"),
        F.sum(F.when(~v, y * y).otherwise(0.0)).alias("ss_fit"),
        F.sum(F.when(v, 1.0).otherwise(0.0)).alias("n_val"),
        F.sum(F.when(v, y).otherwise(0.0)).alias("s_val"),
        F.sum(F.when(v, y * y).otherwise(0.0)).alias("ss_val"),
    )


def forest_units(rows: DataFrame, row_key: Column, unit_col: str, target: str, params: ForestParams) -> DataFrame:
    """Per unit: x and per-tree arrays of bootstrap draws w, drawn target sums s
    and distinct drawn rows c (tree order)."""
    trees = rows.select(
        unit_col, "x", F.col(target).alias("_y"), row_key.alias("_rk"),
        F.explode(F.sequence(F.lit(0), F.lit(params.n_trees - 1))).alias("tree"),
    ).withColumn("_w", bootstrap_draws(params.seed, F.col("_rk"), F.col("tree")).cast("double"))
    per_tree = trees.groupBy(unit_col, "tree").agg(
        F.first("x").alias("x"),
        F.sum("_w").alias("w"),
        F.sum(F.col("_w") * F.col("_y")).alias("s"),
        F.sum(F.when(F.col("_w") > 0, 1.0).otherwise(0.0)).alias("c"),
    )
    return per_tree.groupBy(unit_col).agg(
        F.first("x").alias("x"),
        F.sort_array(F.collect_list(F.struct("tree", "w", "s", "c"))).alias("t"),
    ).select(unit_col, "x", F.col("t.w").alias("w"), F.col("t.s").alias("s"), F.col("t.c").alias("c"))


def oob_r2(rows: DataFrame, row_key: Column, unit_col: str, target: str, model: dict) -> dict:
    """Out-of-bag R2: each row is scored by the mean of the trees that did not draw it."""
    n_trees = len(model["trees"])
    seed = model["params"]["seed"]
    units = rows.select(unit_col, "x").dropDuplicates([unit_col])
    per_tree = _per_tree_predictions(units, model)
    keyed = rows.select(unit_col, F.col(target).alias("_y"), row_key.alias("_rk")).join(per_tree, unit_col)
    missed = F.filter(
        F.sequence(F.lit(0), F.lit(n_trees - 1)),
        lambda t: bootstrap_draws(seed, F.col("_rk"), t) == 0,
    )
    scored = keyed.select("_y", "tree_pred", missed.alias("_missed")).select(
        "_y",
        F.size("_missed").alias("_k"),
        F.aggregate("_missed", F.lit(0.0), lambda acc, t: acc + F.element_at(F.col("tree_pred"), t + 1)).alias("_s"),
    ).where(F.col("_k") > 0).select("_y", (F.col("_s") / F.col("_k")).alias("_p"))
    row = scored.agg(*metric_aggs("_y", "_p")).select("_n", *finalize()).first()
    return {"n_scored": int(row["_n"] or 0), "oob_r2": row["R2"]}


def _per_tree_predictions(units: DataFrame, model: dict) -> DataFrame:
    spark = units.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(json.dumps(model))
    key = units.columns[0]
    schema = T.StructType([units.schema[key], T.StructField("tree_pred", T.ArrayType(T.DoubleType()))])

    def run(batches):
        from assayflow.learners.boosting import predict_tree

        m = json.loads(bc.value)
        for batch in batches:
            xs = batch.column(1).to_pylist()
            if not xs:
                continue
            x = np.asarray(xs, dtype=np.float64).reshape(len(xs), -1)
            preds = np.stack([predict_tree(t, x) for t in m["trees"]], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(preds.tolist(), pa.list_(pa.float64()))],
                                             names=[key, "tree_pred"])

    return units.mapInArrow(run, schema)


# ------------------------------------------------------------------ the estimator


def default_params(learner: str) -> dict:
    if learner in BOOSTED:
        return asdict(PRESETS[learner])
    if learner == "forest":
        return asdict(ForestParams())
    if learner == "mlp":
        return asdict(MLPParams())
    raise ValueError(f"unknown learner {learner!r}; expected one of {LEARNERS}")


def _kind(learner: str) -> str:
    return "boosted" if learner in BOOSTED else learner


class TwoStageFit:
    """A fitted two-stage model with its preprocessing and fit diagnostics."""

    def __init__(self, meta: dict):
        self.meta = meta

    # ---- scoring
    def score_ligands(self, prepared: DataFrame, features: DataFrame) -> DataFrame:
        m = self.meta
        lig = ligand_matrix(prepared, features, m["descriptor_names"], m["medians"])
        x = select_features("x", m["kept_a"])
        if m["scaler_a"]:
            lig = lig.select("LigandID", x.alias("x0")).select("LigandID", standardized("x0", *m["scaler_a"]).alias("x"))
        else:
            lig = lig.select("LigandID", x.alias("x"))
        return predict_column(lig, "x", m["model_a"], "pred_baseline_ligand").select("LigandID", "pred_baseline_ligand")

    def score_sequences(self, prepared: DataFrame) -> DataFrame:
        m = self.meta
        seq = sequence_matrix(prepared, m["reference"])
        x = select_features("x", m["kept_b"])
        if m["scaler_b"]:
            seq = seq.select("sequence", x.alias("x0")).select("sequence", standardized("x0", *m["scaler_b"]).alias("x"))
        else:
            seq = seq.select("sequence", x.alias("x"))
        return predict_column(seq, "x", m["model_b"], "pred_residual_mutation").select("sequence", "pred_residual_mutation")

    def require_length(self, prepared: DataFrame) -> None:
        """Fail unless all sequences are as long as the model's reference."""
        lengths = prepared.select(F.length(normalize_sequence("site_sequence")).alias("L")).distinct().collect()
        wrong = [r["L"] for r in lengths if r["L"] != len(self.meta["reference"])]
        if wrong:
            raise ValueError(f"sequence lengths {wrong} differ from the model's reference length {len(self.meta['reference'])}")

    def transform(self, prepared: DataFrame, features: DataFrame) -> DataFrame:
        """Score collapsed rows: both parts per dimension, then joined back to rows."""
        self.require_length(prepared)
        a = self.score_ligands(prepared, features)
        b = self.score_sequences(prepared)
        rows = prepared.withColumn("sequence", normalize_sequence("site_sequence"))
        return (
            rows.join(a, "LigandID", "left").join(b, "sequence", "left")
            .select(
                F.col("ligand_smiles").alias("SMILES"), F.col("site_sequence").alias("ActiveSiteSeq"), "LigandID",
                F.col("binding_affinity").alias("y_test"),
                (F.col("pred_baseline_ligand") + F.col("pred_residual_mutation")).alias("y_pred"),
                "pred_baseline_ligand", "pred_residual_mutation",
                *([F.col("split")] if "split" in prepared.columns else []),
            )
        )

    # ---- persistence
    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(self.meta),)], "model string").coalesce(1).write.text(
            f"{path.rstrip('/')}/model"
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TwoStageFit":
        try:
            text = spark.read.text(f"{path.rstrip('/')}/model").collect()
        except Exception as exc:
            raise FileNotFoundError(f"no saved two-stage model at {path}") from exc
        if not text:
            raise FileNotFoundError(f"no saved two-stage model at {path}")
        return TwoStageFit(json.loads("".join(r[0] for r in text)))


def fit_two_stage(
    prepared: DataFrame,
    features: DataFrame,
    learner: str = "depthwise",
    params: dict | None = None,
    descriptor_names: list[str] | None = None,
    seed: int = SEED,
    feature_source: str = "panel",
) -> TwoStageFit:
    """Fit Stage A on training ligands and Stage B on training rows' residuals.

    ``prepared`` is the table of ``prepare_training_set``; ``features`` is a
    long (LigandID, descriptor, value) table; ``descriptor_names`` (at most 20)
    defaults to every name in ``features``.
    """
    params = {**default_params(learner), **(params or {})}
    kind = _kind(learner)
    train = prepared.where((F.col("split") == "train") & is_finite("binding_affinity"))
    if descriptor_names is None:
        descriptor_names = sorted(r[0] for r in features.select("descriptor").distinct().collect())
    if len(descriptor_names) > MAX_DESCRIPTORS:
        raise ValueError(f"{len(descriptor_names)} descriptors; name at most {MAX_DESCRIPTORS}, for example the top ones of an importance file")
    reference = replicates.reference_value(prepared)
    medians = ligand_medians(prepared, features, descriptor_names)

    # Stage A: one unit per training ligand, target the mean of its collapsed rows.
    lig_x = ligand_matrix(prepared, features, descriptor_names, medians)
    means = train.groupBy("LigandID").agg(F.avg("binding_affinity").alias("y"))
    lig_train = means.join(lig_x, "LigandID")
    kept_a = non_constant(lig_train, len(descriptor_names))
    if not kept_a:
        raise ValueError("Stage A has no non-constant descriptor over training ligands")
    a_rows = lig_train.select("LigandID", "y", select_features("x", kept_a).alias("x"))

    # Stage B features: deltas of each normalised sequence against the reference.
    seq_x = sequence_matrix(prepared, reference)
    b_names = feature_names_delta(len(reference))
    train_seqs = train.select(normalize_sequence("site_sequence").alias("sequence")).distinct()
    kept_b = non_constant(seq_x.join(train_seqs, "sequence"), len(b_names))
    if not kept_b:
        raise ValueError("Stage B has no non-constant delta feature over training rows")

    scaler_a = scaler_b = None
    diagnostics: dict = {}
    if kind == "mlp":
        scaler_a = scaler(a_rows)
        a_rows = a_rows.withColumn("x", standardized("x", *scaler_a))
    if kind == "boosted":
        a_valid = splits.flag_smallest(a_rows.select("LigandID"), ["LigandID"], splits.share_of(VALID_SHARE), seed,
                                       "stage_a_valid", "_valid")
        units_a = boosted_units(a_rows.join(a_valid, "LigandID"), "LigandID", "y", "_valid")
        model_a = fit_units(units_a, kind, params, len(kept_a))
    elif kind == "forest":
        fp = ForestParams(**params)
        units_a = forest_units(a_rows, F.col("LigandID"), "LigandID", "y", fp)
        model_a = fit_units(units_a, kind, params, len(kept_a))
        diagnostics["oob_a"] = oob_r2(a_rows, F.col("LigandID"), "LigandID", "y", model_a)
    else:
        roles = splits.prefix_split(a_rows.select("LigandID"), ["LigandID"], 5, 0.85, seed, "mlp_a")
        units_a = a_rows.join(roles, "LigandID").select("x", "y", (F.col("role") == "fit").alias("fit"))
        model_a = fit_units(units_a, kind, params, len(kept_a))

    meta = {
        "learner": learner, "params": params, "reference": reference, "descriptor_names": descriptor_names,
        "medians": medians, "kept_a": kept_a, "kept_b": kept_b,
        "kept_a_names": [descriptor_names[i] for i in kept_a], "kept_b_names": [b_names[i] for i in kept_b],
        "scaler_a": scaler_a, "scaler_b": None, "model_a": model_a, "model_b": None,
        "test_share": TEST_SHARE, "seed": seed, "feature_source": feature_source,
    }
    fitted = TwoStageFit(meta)

    # Stage B: residual of each training row against Stage A's in-sample prediction.
    pred_a = fitted.score_ligands(prepared, features)
    b_rows = (
        train.join(pred_a, "LigandID")
        .withColumn("sequence", normalize_sequence("site_sequence"))
        .join(seq_x.select("sequence", select_features("x", kept_b).alias("x")), "sequence")
        .select("ligand_smiles", "site_sequence", "sequence", "x",
                (F.col("binding_affinity") - F.col("pred_baseline_ligand")).alias("r"))
    )
    if kind == "boosted":
        keys = b_rows.select("ligand_smiles", "site_sequence")
        b_valid = splits.flag_smallest(keys, ["ligand_smiles", "site_sequence"], splits.share_of(VALID_SHARE), seed,
                                       "stage_b_valid", "_valid")
        units_b = boosted_units(b_rows.join(b_valid, ["ligand_smiles", "site_sequence"]), "sequence", "r", "_valid")
        model_b = fit_units(units_b, kind, params, len(kept_b))
    elif kind == "forest":
        fp = ForestParams(**params)
        rk = F.concat_ws(" ", "ligand_smiles", "site_sequence")
        units_b = forest_units(b_rows, rk, "sequence", "r", fp)
        model_b = fit_units(units_b, kind, params, len(kept_b))
        diagnostics["oob_b"] = oob_r2(b_rows, rk, "sequence", "r", model_b)
    else:
        scaler_b = scaler(b_rows)
        meta["scaler_b"] = scaler_b
        b_rows = b_rows.withColumn("x", standardized("x", *scaler_b))
        roles = splits.prefix_split(b_rows.select("ligand_smiles", "site_sequence"),
                                    ["ligand_smiles", "site_sequence"], 20, 0.85, seed, "mlp_b")
        units_b = b_rows.join(roles, ["ligand_smiles", "site_sequence"]).select(
            "x", F.col("r").alias("y"), (F.col("role") == "fit").alias("fit"))
        model_b = fit_units(units_b, kind, params, len(kept_b))
    meta["model_b"] = model_b
    meta["diagnostics"] = diagnostics
    return fitted


# ------------------------------------------------------------------ ensembles


def save_ensemble(spark: SparkSession, members: dict[str, TwoStageFit], weights: dict[str, float], path: str) -> None:
    """Write fitted members with their weights, so that the ensemble can score new rows."""
    rows = [(name, float(weights[name]), json.dumps(fitted.meta)) for name, fitted in members.items()]
    spark.createDataFrame(rows, "model string, weight double, fitted string").coalesce(1).write.parquet(f"{path}/members")


def load_ensemble(spark: SparkSession, path: str) -> list[tuple[str, float, TwoStageFit]]:
    """Name, weight and model of every member of a saved ensemble, by name."""
    try:
        rows = spark.read.parquet(f"{path.rstrip('/')}/members").collect()
    except AnalysisException as exc:
        raise FileNotFoundError(f"no saved ensemble at {path}") from exc
    return [(r["model"], r["weight"], TwoStageFit(json.loads(r["fitted"]))) for r in sorted(rows, key=lambda r: r["model"])]


def member_parts(fits: list[TwoStageFit], prepared: DataFrame, features: DataFrame) -> DataFrame:
    """``prepared`` with both parts of every model's prediction, ``a_<i>`` and ``b_<i>``.

    The models' scores are put side by side per molecule and per sequence, so the rows are
    joined twice, however many models there are.
    """
    if any(len(f.meta["reference"]) != len(fits[0].meta["reference"]) for f in fits):
        raise ValueError("the models were trained on sequences of different lengths")
    fits[0].require_length(prepared)
    ligands = [f.score_ligands(prepared, features).withColumnRenamed("pred_baseline_ligand", f"a_{i}") for i, f in enumerate(fits)]
    sequences = [f.score_sequences(prepared).withColumnRenamed("pred_residual_mutation", f"b_{i}") for i, f in enumerate(fits)]
    return (
        prepared.withColumn("sequence", normalize_sequence("site_sequence"))
        .join(reduce(lambda x, y: x.join(y, "LigandID"), ligands), "LigandID")
        .join(reduce(lambda x, y: x.join(y, "sequence"), sequences), "sequence")
    )


def score_ensemble(members: list[tuple[str, float, TwoStageFit]], prepared: DataFrame, features: DataFrame) -> DataFrame:
    """SMILES, ActiveSiteSeq, LigandID, y_test, a column per member with its prediction and their weighted
    sum ``y_pred``. ``features`` holds the descriptors of all members."""
    parts = [F.col(f"a_{i}") + F.col(f"b_{i}") for i in range(len(members))]
    blend = reduce(lambda x, y: x + y, [F.lit(weight) * part for (_, weight, _), part in zip(members, parts)])
    return member_parts([fitted for _, _, fitted in members], prepared, features).select(
        F.col("ligand_smiles").alias("SMILES"), F.col("site_sequence").alias("ActiveSiteSeq"), "LigandID",
        F.col("binding_affinity").alias("y_test"), *[part.alias(name) for (name, _, _), part in zip(members, parts)], blend.alias("y_pred"))


# ------------------------------------------------------------------ report


def stage_summary(model: dict) -> dict:
    if model["kind"] == "boosted":
        return {"best_iteration": model["best_round"], "trees_kept": len(model["trees"]), "rounds_run": model["rounds_run"]}
    if model["kind"] == "forest":
        return {"trees": len(model["trees"])}
    return {"best_epoch": model["best_epoch"], "best_val_rmse": model["best_val_rmse"],
            "last_val_rmse": model["last_val_rmse"], "epochs_run": model["epochs_run"]}


def run_report(fitted: TwoStageFit, scored: DataFrame) -> dict:
    """Metrics on train and test rows, counts, reference, features and per-stage diagnostics."""
    finite = scored.where(is_finite("y_test") & F.col("y_pred").isNotNull())
    metrics = finite.groupBy("split").agg(
        *metric_aggs("y_test", "y_pred"),
        F.count_distinct("LigandID").alias("n_ligands"),
        F.count_distinct("ActiveSiteSeq").alias("n_sequences"),
    ).select("split", F.col("_n").alias("n_rows"), "n_ligands", "n_sequences", *finalize())
    base = finite.withColumn("y_pred", F.col("pred_baseline_ligand")).groupBy("split").agg(
        *metric_aggs("y_test", "y_pred")).select("split", F.sqrt(F.col("_sse") / F.col("_n")).alias("RMSE_stage_a"))
    out = {r["split"]: r.asDict() for r in metrics.join(base, "split").collect()}
    m = fitted.meta
    return {
        "learner": m["learner"],
        "settings": m["params"],
        "reference_sequence": m["reference"],
        "descriptor_names": m["descriptor_names"],
        "stage_a_features": m["kept_a_names"],
        "stage_b_features": m["kept_b_names"],
        "test_share": m["test_share"],
        "seed": m["seed"],
        "train": out.get("train"),
        "test": out.get("test"),
        "stage_a": stage_summary(m["model_a"]),
        "stage_b": stage_summary(m["model_b"]),
        **m.get("diagnostics", {}),
    }
