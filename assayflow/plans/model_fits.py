"""Training jobs: the prepared table, the five two-stage trainers and the
single-stage fits. Each takes (spark, data_dir), writes its outputs under a
fresh folder of the shared checkpoint location and returns the held-out
predictions (or the stage's table) read back from storage."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions.text import is_finite, normalize_sequence, utc
from assayflow.operators import backtest, ensemble, molecules, screening, splits, training_store, twostage
from assayflow.operators.cleaning import repair_nanomolar
from assayflow.operators.descriptors import PANEL
from assayflow.operators.importance import leading_ligand_features
from assayflow.operators.tuning import trainer_params
from assayflow.plans.assay_tables import assays
from assayflow.session import scratch_path
from assayflow.sources.importance import load_importance, read_importance
from assayflow.sources.settings import resolve
from assayflow.sources.tables import read_table


def prepared_table(spark: SparkSession, data_dir: str, folder: str | None = None, repair: bool = False) -> DataFrame:
    """Prepare the assay rows and write them to ``folder``/table, with the rows
    an invalid SMILES removes in ``folder``/quarantine; returns the table.
    ``repair`` first turns nanomolar affinities into pKd."""
    folder = folder or scratch_path(spark, "prepared")
    raw = assays(spark, data_dir)
    if repair:
        raw = repair_nanomolar(raw).drop("original_affinity", "was_nanomolar")
    molecules.write_quarantine(molecules.quarantined_rows(raw), f"{folder}/quarantine")
    return twostage.write_table(twostage.prepare_training_set(raw), f"{folder}/table")


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_table(spark, data_dir)


#: Columns of the feature table that come from the external descriptor table.
EXTERNAL_DESCRIPTORS = (
    "xd_dipole", "xd_volume", "xd_pka_acid", "xd_pka_base", "xd_solubility", "xd_flex_index", "xd_batch_flag", "xd_unused",
)


def prepare_leak_free_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feature table of all collapsed rows, with medians and reference sequence of the training rows alone.

    Both are stored as JSON in ``out_dir``/learned, the table in ``out_dir``/features.
    """
    out_dir = out_dir or scratch_path(spark, "leak_free")
    rows = twostage.write_table(twostage.prepare_training_set(assays(spark, data_dir)), f"{out_dir}/rows")
    external = twostage.external_descriptors(read_table(spark, data_dir, "ligand_descriptor_values"))
    external = twostage.write_table(external, f"{out_dir}/descriptors")
    table, learned = twostage.leak_free_features(rows, external, list(EXTERNAL_DESCRIPTORS))
    spark.createDataFrame([(json.dumps(learned),)], "learned string").coalesce(1).write.text(f"{out_dir}/learned")
    return twostage.write_table(table, f"{out_dir}/features")


def refresh_training_set(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Apply the assay exports to a stored training table, one UTC month of arrival after another.

    Months that ``store`` already holds are passed over, so the job can be stopped and
    started again, or run whenever a month is complete.
    """
    if store is None:
        store = scratch_path(spark, "training_store")
        training_store.create(spark, store)
    month = F.to_date(F.date_trunc("month", utc("loaded_at")))
    rows = assays(spark, data_dir)
    for r in rows.select(month.alias("month")).distinct().orderBy("month").collect():
        training_store.apply_batch(spark, store, r["month"], rows.where(month == F.lit(r["month"])), scratch_path(spark, "training_version"))
    return training_store.current(spark, store)


def ligand_features(spark: SparkSession, data_dir: str, rows: DataFrame, source: str, names: Iterable[str] | None = None) -> DataFrame:
    """Ligand descriptors in long form: the molecule panel (or those of ``names``), or the external table."""
    if source == "external":
        return twostage.external_descriptors(read_table(spark, data_dir, "ligand_descriptor_values"))
    return twostage.panel_descriptors(rows, names or PANEL)


def model_features(spark: SparkSession, data_dir: str, rows: DataFrame, *fits: twostage.TwoStageFit) -> DataFrame:
    """All descriptors that the fitted models ask for."""
    names: dict[str, set] = {}
    for fitted in fits:
        names.setdefault(fitted.meta.get("feature_source", "panel"), set()).update(fitted.meta["descriptor_names"])
    return reduce(DataFrame.unionByName, [ligand_features(spark, data_dir, rows, s, sorted(names[s])) for s in sorted(names)])


def important_descriptors(spark: SparkSession, data_dir: str, file: str | None = None) -> list[str]:
    """The best ligand features of an importance file, best first.

    ``file`` is a name in ``importance_scores`` (by default the first) or a path to a CSV file.
    A file that is missing or has no usable ligand feature is an error.
    """
    if file and "/" in file:
        scores = read_importance(spark, file)
    else:
        scores = read_table(spark, data_dir, "importance_scores")
        file = file or scores.agg(F.min("file_name")).first()[0]
        scores = scores.where(F.col("file_name") == file)
    names = leading_ligand_features(load_importance(scores))
    if not names:
        raise ValueError(f"no ligand feature in importance file {file!r}")
    return names


def tuned_settings(spark: SparkSession, data_dir: str, file: str | None = None, learner: str = "xgb") -> tuple[str, dict]:
    """The trainer and its parameters that a tuning file asks for.

    ``file`` is a name in ``learner_settings`` (by default the learner's first) or a path to
    a JSON file of ``learner``. A missing or broken file gives the learner's defaults.
    """
    if file and "/" in file:
        try:
            found = [(learner, r["value"]) for r in spark.read.text(file, wholetext=True).collect()]
        except AnalysisException:
            found = []
    else:
        rows = read_table(spark, data_dir, "learner_settings")
        rows = rows.where(F.col("file_name") == file) if file else rows.where(F.col("learner") == learner)
        found = [(r["learner"], r["body"]) for r in rows.orderBy("file_name").limit(1).collect()]
    learner, body = found[0] if found else (learner, None)
    rounds, patience, params = resolve(learner, body)
    return trainer_params(learner, rounds, patience, json.dumps(params))


def train_two_stage(spark: SparkSession, data_dir: str, learner: str, out_dir: str | None = None,
                    feature_source: str = "panel", params: dict | None = None,
                    importance_file: str | None = None, descriptor_names: list[str] | None = None) -> DataFrame:
    """Repair nanomolar affinities, prepare, fit both stages with ``learner`` on the molecule panel (or the
    external descriptors), and write test predictions, the run report and the
    model under ``out_dir``. ``importance_file`` is an importance file
    whose top descriptors and fingerprint bits are used instead of the panel."""
    out_dir = out_dir or scratch_path(spark, f"two_stage_{learner}")
    prepared = prepared_table(spark, data_dir, f"{out_dir}/prepared", repair=True)
    names = important_descriptors(spark, data_dir, importance_file) if importance_file else descriptor_names
    features = twostage.write_table(
        ligand_features(spark, data_dir, prepared, feature_source, names), f"{out_dir}/ligand_descriptors"
    )
    known = {r[0] for r in features.select("descriptor").distinct().collect()}
    if unknown := [n for n in names or () if n not in known]:
        raise ValueError(f"no values of these descriptors: {', '.join(unknown)}")
    fitted = twostage.fit_two_stage(prepared, features, learner, params, names, feature_source=feature_source)
    scored = twostage.write_table(fitted.transform(prepared, features), f"{out_dir}/scored")
    report = twostage.run_report(fitted, scored)
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.text(
        f"{out_dir}/report"
    )
    fitted.save(spark, out_dir)
    test = scored.where(F.col("split") == "test").select(*twostage.PREDICTION_COLUMNS)
    return twostage.write_table(test, f"{out_dir}/predictions")


def train_depthwise_boosted_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_two_stage(spark, data_dir, "depthwise")


def train_leafwise_boosted_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_two_stage(spark, data_dir, "leafwise")


def train_symmetric_boosted_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_two_stage(spark, data_dir, "symmetric")


def train_forest_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_two_stage(spark, data_dir, "forest")


def train_mlp_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_two_stage(spark, data_dir, "mlp")


def _external_fit(spark: SparkSession, data_dir: str, learner: str, name: str):
    out_dir = scratch_path(spark, name)
    prepared = prepared_table(spark, data_dir, f"{out_dir}/prepared")
    values = read_table(spark, data_dir, "ligand_descriptor_values")
    features = twostage.write_table(twostage.external_descriptors(values), f"{out_dir}/ligand_descriptors")
    return prepared, features, twostage.fit_two_stage(prepared, features, learner, feature_source="external")


def stage_a_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per molecule (training and test): its smallest spelling and Stage A's prediction."""
    prepared, features, fitted = _external_fit(spark, data_dir, "depthwise", "stage_a_fit")
    spelling = prepared.groupBy("LigandID").agg(F.min("ligand_smiles").alias("spelling"))
    return fitted.score_ligands(prepared, features).join(spelling, "LigandID").select(
        "spelling", F.col("pred_baseline_ligand").alias("pred_baseline")
    )


def stage_b_mutation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct normalised sequence: Stage B's predicted residual."""
    prepared, _, fitted = _external_fit(spark, data_dir, "depthwise", "stage_b_fit")
    return fitted.score_sequences(prepared).select("sequence", F.col("pred_residual_mutation").alias("pred_residual"))


def forest_oob_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-bag R2 of both forest stages (external descriptors for Stage A)."""
    _, _, fitted = _external_fit(spark, data_dir, "forest", "forest_oob")
    d = fitted.meta["diagnostics"]
    rows = [("A", d["oob_a"]["n_scored"], d["oob_a"]["oob_r2"]), ("B", d["oob_b"]["n_scored"], d["oob_b"]["oob_r2"])]
    return spark.createDataFrame(rows, "stage string, n_scored bigint, oob_r2 double")


def score_rows(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score every collapsed assay row with a saved model (its medians, kept
    features and scalers); the affinity is carried along, never used."""
    fitted = twostage.TwoStageFit.load(spark, model_dir)
    out_dir = scratch_path(spark, "scored")
    rows = twostage.prepare_training_set(assays(spark, data_dir)).drop("split")
    rows = twostage.write_table(rows, f"{out_dir}/rows")
    features = model_features(spark, data_dir, rows, fitted)
    scored = fitted.transform(rows, features).select(*twostage.PREDICTION_COLUMNS)
    return twostage.write_table(scored, f"{out_dir}/predictions")


def screen_unmeasured_pairs(spark: SparkSession, data_dir: str, model_dir: str, k: int = 100) -> DataFrame:
    """Per active-site variant, the ``k`` molecules never measured on it that a saved model predicts to bind best."""
    fitted = twostage.TwoStageFit.load(spark, model_dir)
    out_dir = scratch_path(spark, "screening")
    rows = twostage.write_table(twostage.prepare_training_set(assays(spark, data_dir)).drop("split"), f"{out_dir}/rows")
    features = model_features(spark, data_dir, rows, fitted)
    spelling = rows.groupBy("LigandID").agg(F.min("ligand_smiles").alias("spelling"))
    measured = rows.select("LigandID", normalize_sequence("site_sequence").alias("sequence"))
    best = screening.best_unmeasured(
        fitted.score_ligands(rows, features).join(spelling, "LigandID"), fitted.score_sequences(rows), measured, k)
    return twostage.write_table(best, f"{out_dir}/candidates")


def backtest_by_month(spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Errors, by month of measurement, of a model that knows only what was loaded before ``cutoff``."""
    out_dir = scratch_path(spark, "backtest")
    rows = repair_nanomolar(assays(spark, data_dir)).drop("original_affinity", "was_nanomolar")
    fitted, train = backtest.fit_known(rows, cutoff, out_dir)
    fitted.save(spark, out_dir)
    scored = backtest.score_later(fitted, train, rows, cutoff, out_dir)
    return backtest.errors_by_month(scored, train.agg(F.avg("binding_affinity")).first()[0])


#: Members of an ensemble, by the names that prediction files use, and their learners.
MEMBERS = {"xgb": "depthwise", "lgbm": "leafwise", "catboost": "symmetric", "random_forest": "forest", "mlp": "mlp"}


def train_members(spark: SparkSession, data_dir: str, out_dir: str, members: dict[str, str] | None = None) -> DataFrame:
    """Fit every member on the same molecules and score the same held-out ones, for tuning blends.

    A share of the molecules that are not held out for testing is held out as 'valid'.
    Members see neither. Models are saved in ``out_dir``/<member>, their predictions of
    'valid' and 'test' rows in ``out_dir``/predictions.
    """
    prepared = prepared_table(spark, data_dir, f"{out_dir}/prepared", repair=True)
    open_ligands = prepared.where("split = 'train'").select("LigandID").distinct()
    valid = splits.flag_smallest(open_ligands, ["LigandID"], splits.share_of(twostage.VALID_SHARE), twostage.SEED, "member_valid", "_valid")
    dealt = prepared.join(valid, "LigandID", "left").withColumn("split", F.when(F.col("_valid"), "valid").otherwise(F.col("split"))).drop("_valid")
    # Written once, so that a row keeps its number for every member.
    dealt = twostage.write_table(dealt.withColumn("row_id", F.monotonically_increasing_id()), f"{out_dir}/rows")
    features = twostage.write_table(twostage.panel_descriptors(dealt), f"{out_dir}/ligand_descriptors")
    train, held_out = dealt.where("split = 'train'"), dealt.where((F.col("split") != "train") & is_finite("binding_affinity"))
    fits = {}
    for name, learner in (members or MEMBERS).items():
        fits[name] = twostage.fit_two_stage(train, features, learner)
        fits[name].save(spark, f"{out_dir}/{name}")
    parts = [F.struct(F.lit(name).alias("model"), F.col(f"a_{i}").alias("a"), F.col(f"b_{i}").alias("b")) for i, name in enumerate(fits)]
    scored = twostage.member_parts(list(fits.values()), held_out, features).select("*", F.explode(F.array(*parts)).alias("p"))
    return twostage.write_table(scored.select(
        "row_id", "p.model", F.col("ligand_smiles").alias("SMILES"), F.col("site_sequence").alias("ActiveSiteSeq"), "LigandID",
        F.col("binding_affinity").alias("y_test"), (F.col("p.a") + F.col("p.b")).alias("y_pred"),
        F.col("p.a").alias("pred_baseline_ligand"), F.col("p.b").alias("pred_residual_mutation"), "split"), f"{out_dir}/predictions")


def trainer_member_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of all five trainers for the same held-out rows, as prediction files hold them."""
    return train_members(spark, data_dir, scratch_path(spark, "members"))


def train_ensemble(spark: SparkSession, data_dir: str, out_dir: str, members: dict[str, str] | None = None) -> dict[str, float]:
    """Train the members, choose their weights on 'valid' rows and save all as one ensemble; returns the weights."""
    members = members or MEMBERS
    preds = train_members(spark, data_dir, f"{out_dir}/training", members)
    names = sorted(members)
    weights = dict(zip(names, ensemble.search_weights(spark, ensemble.wide_rows(preds, names, "valid"), names)))
    twostage.save_ensemble(spark, {n: twostage.TwoStageFit.load(spark, f"{out_dir}/training/{n}") for n in names}, weights, out_dir)
    return weights


def combine_models(spark: SparkSession, weights: dict[str, float], out_dir: str) -> None:
    """Save one ensemble of trained models; ``weights`` maps their folders to their weights."""
    twostage.save_ensemble(spark, {d: twostage.TwoStageFit.load(spark, d) for d in weights}, weights, out_dir)


def score_rows_with_ensemble(spark: SparkSession, data_dir: str, ensemble_dir: str) -> DataFrame:
    """Score every collapsed assay row with a saved ensemble: each member's prediction and their weighted sum."""
    members = twostage.load_ensemble(spark, ensemble_dir)
    out_dir = scratch_path(spark, "ensemble_scores")
    rows = twostage.write_table(twostage.prepare_training_set(assays(spark, data_dir)).drop("split"), f"{out_dir}/rows")
    features = twostage.write_table(model_features(spark, data_dir, rows, *[f for _, _, f in members]), f"{out_dir}/descriptors")
    return twostage.write_table(twostage.score_ensemble(members, rows, features), f"{out_dir}/predictions")


def train_from_project_files(spark: SparkSession, data_dir: str, importance_file: str | None = None,
                             tuning_file: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Train the two-stage model that a project's files describe: descriptors and fingerprint bits chosen by an
    importance file, learner, rounds, patience and parameters by a tuning file. Both can be names or paths."""
    names = important_descriptors(spark, data_dir, importance_file)
    learner, params = tuned_settings(spark, data_dir, tuning_file)
    return train_two_stage(spark, data_dir, learner, out_dir, params=params, descriptor_names=names)
