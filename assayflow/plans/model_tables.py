"""Jobs over model outputs and tuning artefacts: member predictions,
attributions, importance files, training curves and tuning files. Each takes
(spark, data_dir) and returns a DataFrame. Jobs that also write files take an ``out_dir``;
without one they use a fresh folder of the shared checkpoint location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayflow.operators import curves, ensemble, importance, predictions
from assayflow.sources import importance as importance_source
from assayflow.sources import settings
from assayflow.session import cut_lineage, scratch_path
from assayflow.sources.tables import read_table


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_predictions")


def align_member_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.align_member_predictions(_preds(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.regression_metrics(_preds(spark, data_dir))


def run_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-model test report; one JSON document per model is written to ``out_dir``/reports."""
    report = predictions.run_report(_preds(spark, data_dir))
    predictions.write_run_reports(report, f"{out_dir or scratch_path(spark, 'run_reports')}/reports")
    return report


def metrics_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.metrics_by_sequence(_preds(spark, data_dir))


def ligand_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.ligand_leakage_check(_preds(spark, data_dir))


def ensemble_weight_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensemble.weight_grid(spark, ensemble.member_names(_preds(spark, data_dir)))


def optimize_ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensemble.optimize_ensemble_weights(spark, _preds(spark, data_dir))


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensemble.blend_predictions(_preds(spark, data_dir))


def ensemble_gain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensemble.ensemble_gain_report(spark, _preds(spark, data_dir))


def build_uniform_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Equal weights for the reference members; the weights and the report are written to ``out_dir``."""
    report = ensemble.uniform_ensemble(_preds(spark, data_dir))
    members = list(ensemble.REFERENCE_MEMBERS)
    ensemble.write_ensemble(out_dir or scratch_path(spark, "uniform_ensemble"), members, [1.0 / len(members)] * len(members), report)
    return report


def build_tuned_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weights searched on validation rows, blend of test rows; the weights and the
    blend's and members' test metrics are written to ``out_dir``."""
    models, weights, rows = ensemble.tuned_blend(spark, _preds(spark, data_dir))
    ensemble.write_ensemble(out_dir or scratch_path(spark, "tuned_ensemble"), models, weights,
                            ensemble.blend_report(rows, models, weights))
    return rows.select("row_id", "y_test", "y_blend")


def _attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attributions")


def mean_abs_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return importance.mean_abs_attribution(_attributions(spark, data_dir))


def importance_rankings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranked lists; one ranked file per list (and positions when any) is written to ``out_dir``/tables."""
    # One row per feature, read again for every list: attributions are scanned once.
    mean_abs = cut_lineage(importance.mean_abs_attribution(_attributions(spark, data_dir)))
    rankings = cut_lineage(importance.importance_rankings(mean_abs))
    importance.write_rankings(rankings, importance.position_importance(mean_abs),
                              f"{out_dir or scratch_path(spark, 'rankings')}/tables")
    return rankings


def position_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return importance.position_importance(importance.mean_abs_attribution(_attributions(spark, data_dir)))


def importance_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The one-row summary; the summary document is written to ``out_dir``/summary."""
    a = _attributions(spark, data_dir)
    summary = importance.importance_summary(a, importance.importance_rankings(importance.mean_abs_attribution(a)))
    importance.write_summary(summary, f"{out_dir or scratch_path(spark, 'importance_summary')}/summary")
    return summary


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "importance_scores")


def load_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return importance_source.load_importance(_scores(spark, data_dir))


def top_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _scores(spark, data_dir)
    return importance.top_descriptors(importance_source.load_importance(raw), raw)


def split_importance_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return importance.split_importance_families(importance_source.load_importance(_scores(spark, data_dir)))


def early_stopping_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.early_stopping_point(read_table(spark, data_dir, "training_curves"))


def patience_stop_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.patience_stop_epoch(read_table(spark, data_dir, "training_curves"))


def resolve_learner_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return settings.resolve_learner_settings(read_table(spark, data_dir, "learner_settings"))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return. "Not NaN" is written isfinite(x) OR isinf(x): DuckDB's
# isnan() misses some NaN bit patterns that Parquet files carry.
MEAN_ABS_ATTRIBUTION_SQL = """
WITH a AS (SELECT DISTINCT sample_id, feature, value FROM attributions),
     n AS (SELECT count(DISTINCT sample_id) AS n FROM a)
SELECT feature, sum(abs(value)) / (SELECT n FROM n) AS mean_abs_shap FROM a GROUP BY feature
"""

POSITION_IMPORTANCE_SQL = f"""
WITH m AS ({MEAN_ABS_ATTRIBUTION_SQL})
SELECT CAST(regexp_extract(feature, '^prot_pos(\\d+)_', 1) AS INTEGER) AS position,
       sum(mean_abs_shap) AS mean_abs_shap_sum, avg(mean_abs_shap) AS mean_abs_shap_mean
FROM m WHERE regexp_matches(feature, '^prot_pos\\d+_') GROUP BY 1
"""

IMPORTANCE_RANKINGS_SQL = f"""
WITH m AS ({MEAN_ABS_ATTRIBUTION_SQL}),
l AS (
  SELECT 'all' AS list, feature, mean_abs_shap FROM m
  UNION ALL
  SELECT CASE WHEN starts_with(feature, 'prot_') THEN 'protein' ELSE 'ligand' END, feature, mean_abs_shap FROM m
),
r AS (
  SELECT list, CAST(row_number() OVER (PARTITION BY list ORDER BY mean_abs_shap DESC, feature COLLATE "C" ASC) AS INTEGER)
         AS rank, feature, mean_abs_shap FROM l
)
SELECT list, rank, feature, mean_abs_shap FROM r
UNION ALL
SELECT 'top', rank, feature, mean_abs_shap FROM r WHERE list = 'all' AND rank <= 20
"""

REGRESSION_METRICS_SQL = """
WITH p AS (SELECT DISTINCT * FROM member_predictions),
ok AS (SELECT * FROM p WHERE isfinite(y_pred) OR isinf(y_pred)),
miss AS (SELECT model, split, count(*) AS n_missing FROM p WHERE NOT coalesce(isfinite(y_pred) OR isinf(y_pred), FALSE) GROUP BY 1, 2),
agg AS (
  SELECT model, split, count(*) AS n, sum((y_test - y_pred) ^ 2) AS sse,
         var_pop(y_test) * count(*) AS sst, avg(abs(y_test - y_pred)) AS mae
  FROM ok GROUP BY 1, 2
)
SELECT agg.model, agg.split, agg.n, coalesce(miss.n_missing, 0) AS n_missing,
       CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS R2,
       sqrt(sse / n) AS RMSE, mae AS MAE
FROM agg LEFT JOIN miss USING (model, split)
"""

LIGAND_LEAKAGE_CHECK_SQL = """
WITH p AS (SELECT DISTINCT * FROM member_predictions WHERE LigandID IS NOT NULL)
SELECT LigandID, count(DISTINCT split) AS n_splits, count(*) AS n_rows
FROM p GROUP BY LigandID HAVING count(DISTINCT split) > 1
"""

_SCORE = r"regexp_replace(mean_abs_shap, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')"

LOAD_IMPORTANCE_SQL = rf"""
SELECT file_name, feature, CAST({_SCORE} AS DOUBLE) AS mean_abs_shap
FROM importance_scores
WHERE feature IS NOT NULL
  AND regexp_full_match({_SCORE}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

SPLIT_IMPORTANCE_FAMILIES_SQL = f"""
WITH k AS ({LOAD_IMPORTANCE_SQL}),
f AS (SELECT *, CASE WHEN starts_with(feature, 'prot_') THEN 'protein' ELSE 'ligand' END AS family FROM k)
SELECT file_name, family,
       CAST(row_number() OVER (PARTITION BY file_name, family ORDER BY mean_abs_shap DESC, feature COLLATE "C")
            AS INTEGER) AS rank,
       feature, mean_abs_shap
FROM f
"""

TOP_DESCRIPTORS_SQL = f"""
WITH k AS ({LOAD_IMPORTANCE_SQL}),
r AS (SELECT file_name, feature,
             CAST(row_number() OVER (PARTITION BY file_name ORDER BY mean_abs_shap DESC, feature COLLATE "C")
                  AS INTEGER) AS rank
      FROM k)
SELECT file_name, rank, feature FROM r WHERE rank <= 20
"""

_USABLE = "(isfinite(y_pred) OR isinf(y_pred))"

ALIGN_MEMBER_PREDICTIONS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM member_predictions)
SELECT row_id, any_value(split) AS split, any_value(y_test) AS y_test,
       max(y_pred) FILTER (WHERE model = 'catboost') AS catboost,
       max(y_pred) FILTER (WHERE model = 'lgbm') AS lgbm,
       max(y_pred) FILTER (WHERE model = 'mlp') AS mlp,
       max(y_pred) FILTER (WHERE model = 'random_forest') AS random_forest,
       max(y_pred) FILTER (WHERE model = 'xgb') AS xgb,
       CAST(count(*) FILTER (WHERE model IN ('catboost', 'lgbm', 'mlp', 'random_forest', 'xgb') AND {_USABLE})
            AS INTEGER) AS n_models
FROM p GROUP BY row_id
"""

METRICS_BY_SEQUENCE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM member_predictions)
SELECT model, ActiveSiteSeq, count(*) AS n, sqrt(avg((y_test - y_pred) ^ 2)) AS RMSE,
       avg(abs(y_test - y_pred)) AS MAE, avg(y_pred - y_test) AS bias
FROM p WHERE split = 'test' AND ActiveSiteSeq IS NOT NULL AND {_USABLE}
GROUP BY model, ActiveSiteSeq
"""

RUN_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM member_predictions),
t AS (SELECT * FROM p WHERE split = 'test' AND {_USABLE}),
a AS (
  SELECT model, count(*) AS n, sum((y_test - y_pred) ^ 2) AS sse, var_pop(y_test) * count(*) AS sst,
         avg(abs(y_test - y_pred)) AS mae, count(LigandID) AS kl, count(ActiveSiteSeq) AS ks,
         count(DISTINCT LigandID) AS nl, count(DISTINCT ActiveSiteSeq) AS ns
  FROM t GROUP BY model
)
SELECT model,
       CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS R2,
       sqrt(sse / n) AS RMSE, mae AS MAE, n AS n_rows,
       CASE WHEN kl > 0 THEN nl END AS n_unique_ligands, CASE WHEN ks > 0 THEN ns END AS n_unique_sequences
FROM a
"""

BLEND_PREDICTIONS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM member_predictions WHERE model IN ('xgb', 'lgbm', 'catboost', 'mlp') AND {_USABLE})
SELECT row_id, any_value(split) AS split, any_value(y_test) AS y_test, sum(0.25 * y_pred) / 1.0 AS y_blend
FROM p GROUP BY row_id HAVING count(DISTINCT model) = 4
"""

BUILD_UNIFORM_ENSEMBLE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM member_predictions),
t AS (SELECT * FROM p WHERE split = 'test' AND model IN ('xgb', 'lgbm', 'catboost', 'mlp') AND {_USABLE}),
a AS (
  SELECT model, count(*) AS n, sum((y_test - y_pred) ^ 2) AS sse,
         sum((y_test - (SELECT avg(y_test) FROM t t2 WHERE t2.model = t.model)) ^ 2) AS sst,
         avg(abs(y_test - y_pred)) AS mae
  FROM t GROUP BY model
)
SELECT model, 0.25 AS weight, 1 - sse / sst AS R2, sqrt(sse / n) AS RMSE, mae AS MAE, n AS n_rows FROM a
"""

# Boosters' patience rule as windows: with no minimum gain an epoch improves
# exactly when it is below every earlier usable value, and the wait is the
# distance (in logged epochs) from the last improvement.
EARLY_STOPPING_POINT_SQL = """
WITH c AS (
  SELECT run_id, learner, stage, epoch, CASE WHEN isfinite(val_rmse) OR isinf(val_rmse) THEN val_rmse END AS v
  FROM training_curves WHERE learner IN ('xgb', 'lgbm', 'catboost')
  QUALIFY row_number() OVER (PARTITION BY run_id, learner, stage, epoch ORDER BY logged_at DESC, v ASC NULLS LAST) = 1
),
o AS (SELECT *, min(v) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM c
      WINDOW w AS (PARTITION BY run_id, learner, stage ORDER BY epoch)),
i AS (SELECT *, v IS NOT NULL AND (before IS NULL OR v < before) AS improves FROM o),
l AS (SELECT *, max(CASE WHEN improves THEN epoch END) OVER (PARTITION BY run_id, learner, stage ORDER BY epoch) AS best FROM i),
s AS (SELECT run_id, learner, stage,
             coalesce(min(epoch) FILTER (WHERE NOT improves AND epoch - best >= CASE learner WHEN 'lgbm' THEN 200 ELSE 100 END),
                      max(epoch)) AS stop_epoch
      FROM l GROUP BY ALL)
SELECT s.run_id, s.learner, s.stage, CAST(l.best AS INTEGER) AS best_epoch, b.v AS best_val_rmse,
       CAST(s.stop_epoch AS INTEGER) AS stop_epoch,
       CAST(CASE WHEN s.learner = 'lgbm' THEN l.best ELSE l.best + 1 END AS INTEGER) AS trees_kept
FROM s JOIN l ON (l.run_id, l.learner, l.stage, l.epoch) = (s.run_id, s.learner, s.stage, s.stop_epoch)
LEFT JOIN c b ON (b.run_id, b.learner, b.stage, b.epoch) = (s.run_id, s.learner, s.stage, l.best)
"""
