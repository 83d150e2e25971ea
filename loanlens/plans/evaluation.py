"""Batch scoring of applicants with a stored logistic model, and its evaluation.

``score_applicants`` builds each model input from the applicant, credit and
earlier-application tables (cleaning, rollups and indicator flags as in the
feature preparation, computing only what the model uses), fills any input
that is still missing with its exact median over all applicants, and applies
the model as one projection. The evaluation jobs then summarise those scores:
confusion counts, recall and precision at 0.30, exact AUC (overall and per
education level), the thinned ROC curve, threshold sweeps and decision shares
under the evaluation and serving policies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens import credit
from loanlens.functions.columns import col, equals_flag
from loanlens.operators import metrics as M
from loanlens.operators import preprocess as PP
from loanlens.operators import rollup as R
from loanlens.operators.calibration import fit_calibration, load_calibration
from loanlens.plans.preparation import CLEAN_ADDED, clean_applicants, fit_ext_medians
from loanlens.session import new_work_dir, reliable_checkpoint, store
from loanlens.sources.bundle import ModelBundle
from loanlens.sources.tables import CreditTables

SWEEP = tuple(round(0.05 * k, 2) for k in range(1, 20))


def applicant_inputs(app: DataFrame, bureau: DataFrame, balance: DataFrame, prev: DataFrame,
                     names: list[str], ext_medians: dict | None = None) -> DataFrame:
    """``SK_ID_CURR``, ``TARGET`` and the named features, before median filling.

    A name is a cleaned applicant column or derived column, a credit rollup
    (``BUREAU_*``), an earlier-application rollup (``PREV_*``) or an indicator
    ``{string column}_{level}``. Only the rollups that are named are built.
    """
    if ext_medians is None:
        ext_medians = fit_ext_medians(app)
    clean = clean_applicants(app, ext_medians)
    plain = set(app.columns) | set(CLEAN_ADDED)
    strings = PP.string_columns(app)
    bureau_names = [n for n in names if n.startswith(credit.BUREAU_PREFIX + "_") and n not in plain]
    prev_names = [n for n in names if n.startswith(credit.PREV_PREFIX + "_") and n not in plain]
    exprs = []
    for n in names:
        if n in plain or n in bureau_names or n in prev_names:
            exprs.append(col(n).cast("double").alias(n))
            continue
        source = next((s for s in sorted(strings, key=len, reverse=True) if n.startswith(s + "_")), None)
        if source is None:
            raise ValueError(f"cannot build model input {n!r} from the credit tables")
        exprs.append(equals_flag(col(source), n[len(source) + 1:]).cast("double").alias(n))
    base = clean
    if bureau_names:
        base = R.attach(base, R.bureau_features(bureau, balance).select(credit.APP_KEY, *bureau_names))
    if prev_names:
        base = R.attach(base, R.previous_features(prev).select(credit.APP_KEY, *prev_names))
    return base.select(credit.APP_KEY, credit.LABEL, *exprs)


def score_with_bundle(inputs: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Fill missing inputs with their exact medians and score: id, label, score.

    The inputs are stored first, as both the medians and the scores read them.
    """
    inputs = store(inputs, "model-inputs")
    filled = PP.median_impute(inputs, PP.exact_medians(inputs, bundle.names))
    return filled.select(credit.APP_KEY, credit.LABEL, bundle.probability(col).alias("score"))


def unfilled_inputs(t: CreditTables, bundle: ModelBundle) -> DataFrame:
    """The model's inputs of every applicant, before missing values are filled.

    The external scores are left unfilled too: their median over all applicants
    is exactly the value the cleaning step would fill in, so one median pass over
    the model inputs serves both steps.
    """
    return applicant_inputs(t.application, t.bureau, t.bureau_balance, t.previous, bundle.names,
                            ext_medians={})


def score_applicants(t: CreditTables, bundle: ModelBundle | None = None) -> DataFrame:
    """Every applicant scored with ``bundle`` (by default the stored risk model)."""
    bundle = bundle or ModelBundle.from_frame(t.risk_model)
    return score_with_bundle(unfilled_inputs(t, bundle), bundle)


def explain_scores(inputs: DataFrame, bundle: ModelBundle) -> DataFrame:
    """What each model input adds to an applicant's score, in log-odds, the largest first.

    One row per applicant and feature. The contributions and the intercept add up to the
    log-odds of the score that :func:`score_with_bundle` gives for the same ``inputs``.
    An applicant's features are ranked inside the row, so nothing is shuffled.
    """
    inputs = store(inputs, "model-inputs")
    medians = PP.exact_medians(inputs, bundle.names)
    parts = []
    for f in bundle.features:
        value = col(f.feature) if medians[f.feature] is None else F.coalesce(col(f.feature), F.lit(medians[f.feature]))
        contribution = F.lit(f.coefficient) * bundle.scaled_input(f, value)
        # adding 0.0 makes -0.0 and 0.0 the same; an input without any value in the table comes last
        order = F.coalesce(-contribution + F.lit(0.0), F.lit(float("inf")))
        parts.append(F.struct(order.alias("order"), F.lit(f.position).cast("long").alias("position"),
                              F.lit(f.feature).alias("feature"), value.alias("value"),
                              col(f.feature).isNull().alias("filled"), contribution.alias("contribution")))
    return (inputs.select(credit.APP_KEY, F.posexplode(F.array_sort(F.array(*parts))).alias("place", "part"))
            .select(credit.APP_KEY, "part.position", "part.feature", "part.value", "part.filled", "part.contribution",
                    (col("place") + 1).alias("rank")))


def calibrate_scores(scores: DataFrame, mapping_dir: str) -> DataFrame:
    """Fit and save the mapping from score to true default probability, and apply it to ``scores``."""
    scores = store(scores, "scores")
    if scores.isEmpty():
        raise ValueError("there are no scores to calibrate")
    fit_calibration(scores, credit.LABEL, "score").save(mapping_dir)
    return load_calibration(mapping_dir).transform(scores)


# --- Jobs ---------------------------------------------------------------------

def score_applicants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every applicant scored with the stored risk model."""
    return score_applicants(CreditTables(spark, data_dir))


def explain_applicant_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every applicant's score broken down into what each model input adds."""
    t = CreditTables(spark, data_dir)
    bundle = ModelBundle.from_frame(t.risk_model)
    return explain_scores(unfilled_inputs(t, bundle), bundle)


def calibrate_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's scores with the default probability that they stand for."""
    calibrated = calibrate_scores(score_applicants(CreditTables(spark, data_dir)), new_work_dir(spark, "calibration"))
    return calibrated.select(credit.APP_KEY, "score", "probability")


def model_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded model's size: features, scaled features and intercept."""
    model = CreditTables(spark, data_dir).risk_model
    return model.agg(F.count(F.lit(1)).alias("features_total"),
                     F.count_if(col("scaled")).alias("features_scaled"),
                     F.first("intercept").alias("intercept"))


def model_bundle_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bundle as a table, reload it in a fresh session and score with it."""
    path = new_work_dir(spark, "model-bundle")
    ModelBundle.from_frame(CreditTables(spark, data_dir).risk_model).save(spark, path)
    loaded = ModelBundle.load(spark.newSession(), path)
    return score_applicants(CreditTables(spark, data_dir), loaded)


def select_model_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw applicant values of the model's inputs that are applicant columns, in long form."""
    t = CreditTables(spark, data_dir)
    bundle = ModelBundle.from_frame(t.risk_model)
    app = t.application
    feats = [f for f in bundle.features if f.feature in app.columns and f.feature not in (credit.APP_KEY, credit.LABEL)]
    cells = [F.struct(F.lit(f.position).cast("long").alias("position"), F.lit(f.feature).alias("feature"),
                      col(f.feature).cast("double").alias("value")) for f in feats]
    return (app.select(credit.APP_KEY, F.explode(F.array(*cells)).alias("c"))
            .select(credit.APP_KEY, "c.position", "c.feature", "c.value"))


def scale_model_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant columns the model scales, standardised with the model's statistics."""
    t = CreditTables(spark, data_dir)
    bundle = ModelBundle.from_frame(t.risk_model)
    app = t.application
    feats = [f for f in bundle.features if f.scaled and f.feature in app.columns]
    return app.select(credit.APP_KEY, *[bundle.scaled_input(f, col(f.feature)).alias(f.feature) for f in feats])


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_applicants(CreditTables(spark, data_dir))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual versus predicted default at 0.30, four cells."""
    return M.confusion_matrix(_scores(spark, data_dir), credit.LABEL, "score", credit.EVAL_THRESHOLD)


def recall_precision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and precision at 0.30."""
    return M.recall_precision(_scores(spark, data_dir), credit.LABEL, "score", credit.EVAL_THRESHOLD)


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the applicant scores."""
    return M.roc_auc(_scores(spark, data_dir), credit.LABEL, "score")


def approx_roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC from a fine fixed histogram of the scores."""
    return M.approx_roc_auc(_scores(spark, data_dir), credit.LABEL, "score")


def roc_auc_by_education_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC within each education level."""
    t = CreditTables(spark, data_dir)
    scores = score_applicants(t)
    edu = t.application.select(credit.APP_KEY, "NAME_EDUCATION_TYPE").where(col("NAME_EDUCATION_TYPE").isNotNull())
    return M.roc_auc(scores.join(edu, credit.APP_KEY), credit.LABEL, "score", ["NAME_EDUCATION_TYPE"])


def roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points thinned to the corners."""
    return M.roc_curve(_scores(spark, data_dir), credit.LABEL, "score")


def evaluation_decisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation-policy decision per applicant."""
    s = _scores(spark, data_dir)
    return s.select(credit.APP_KEY, "score", M.evaluation_decision(col("score")).alias("decision"))


def decision_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of applicants per evaluation-policy decision."""
    d = evaluation_decisions_job(spark, data_dir)
    counts = d.groupBy("decision").agg(F.count(F.lit(1)).alias("applicants"))
    # the total is summed over the grouped rows (one per decision)
    total = F.sum("applicants").over(Window.partitionBy())
    return counts.select("decision", "applicants", (col("applicants") * 100.0 / total).alias("pct"))


def policy_disagreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-count of evaluation-policy and serving-policy decisions."""
    s = _scores(spark, data_dir)
    return (s.select(M.evaluation_decision(col("score")).alias("evaluation_decision"),
                     M.serving_decision(col("score")).alias("serving_decision"))
            .groupBy("evaluation_decision", "serving_decision").agg(F.count(F.lit(1)).alias("applicants")))


def threshold_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, recall and precision at thresholds 0.05 to 0.95."""
    return M.threshold_sweep(_scores(spark, data_dir), credit.LABEL, "score", SWEEP)


def evaluate_model(scores: DataFrame, threshold: float = credit.EVAL_THRESHOLD) -> DataFrame:
    """One row per metric: auc, recall, precision, confusion counts and decision shares."""
    auc = M.roc_auc(scores, credit.LABEL, "score").select(F.lit("auc").alias("metric"), col("auc").alias("value"))
    c = M.confusion_counts(scores, credit.LABEL, "score", threshold)
    rp = c.select(F.explode(F.array(
        F.struct(F.lit("recall").alias("metric"), M.ratio_or_zero(col("tp"), col("tp") + col("fn")).alias("value")),
        F.struct(F.lit("precision").alias("metric"), M.ratio_or_zero(col("tp"), col("tp") + col("fp")).alias("value")),
        *[F.struct(F.lit(k).alias("metric"), col(k).cast("double").alias("value")) for k in ("tn", "fp", "fn", "tp")],
    )).alias("m")).select("m.metric", "m.value")
    d = M.evaluation_decision(col("score"))
    shares = scores.agg(*[(F.count_if(d == F.lit(level)) * 100.0 / F.count(F.lit(1))).alias(name)
                          for name, level in (("share_rechazar", credit.REJECT), ("share_revision", credit.REVIEW),
                                              ("share_aprobar", credit.APPROVE))])
    sh = shares.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), col(n).alias("value"))
        for n in ("share_rechazar", "share_revision", "share_aprobar")])).alias("m")).select("m.metric", "m.value")
    return auc.unionByName(rp).unionByName(sh).withColumn("threshold", F.lit(float(threshold)))


def evaluate_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's quality report on all applicants.

    The scores are stored once, since the report reads them three times.
    """
    return evaluate_model(reliable_checkpoint(_scores(spark, data_dir)))


MODEL_SUMMARY_SQL = """
SELECT count(*) AS features_total, count(*) FILTER (WHERE scaled) AS features_scaled,
       first(intercept) AS intercept
FROM risk_model
"""
