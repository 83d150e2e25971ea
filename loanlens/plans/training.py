"""Training jobs: split applicants 80/20 by class, fit the class-balanced L2
logistic regression on the training side, score the held-out side and keep
the fitted state and model bundle for later scoring.

``train_model`` fits the preparation on all applicants before splitting, as
the original pipeline does, so medians and scaling see the test rows;
``train_model_leak_free`` fits them on the training side only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import credit
from loanlens.functions.columns import col, null_flag
from loanlens.operators import metrics as M
from loanlens.plans.evaluation import evaluate_model
from loanlens.operators import model as ML
from loanlens.operators import preprocess as PP
from loanlens.plans.preparation import (ID_AND_LABEL, FeatureState, fit_ext_medians, fit_feature_state,
                                        joined_features, prepare_feature_table, prepare_features, sentinel_columns)
from loanlens.session import new_work_dir, store
from loanlens.sources.bundle import BundleFeature, ModelBundle
from loanlens.sources.tables import CreditTables

LOGISTIC_FEATURES = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "EXT_SOURCE_1_IS_NULL", "DAYS_EMPLOYED_ANOM")


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 split of applicants that keeps the default rate on both sides."""
    app = CreditTables(spark, data_dir).application.select(credit.APP_KEY, credit.LABEL)
    return (ML.stratified_split(app, credit.APP_KEY, credit.LABEL, credit.TEST_SIZE, credit.SPLIT_SEED)
            .select(credit.APP_KEY, credit.LABEL, "side"))


def balanced_class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, the weight that makes both outcome classes weigh the same."""
    app = CreditTables(spark, data_dir).application.select(credit.APP_KEY, credit.LABEL)
    return ML.balanced_weights(app, credit.LABEL).select(credit.APP_KEY, credit.LABEL, "weight")


def logistic_inputs(app: DataFrame) -> DataFrame:
    """Filled external scores, the first score's missing flag and the sentinel flag."""
    medians = fit_ext_medians(app)
    s = sentinel_columns()
    return app.select(
        credit.APP_KEY, credit.LABEL,
        *[F.coalesce(col(c), F.lit(medians[c])).alias(c) if medians[c] is not None else col(c)
          for c in credit.EXT_SOURCES],
        null_flag(col("EXT_SOURCE_1")).alias("EXT_SOURCE_1_IS_NULL"),
        s["DAYS_EMPLOYED_ANOM"].alias("DAYS_EMPLOYED_ANOM"))


def logistic_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and intercept of the penalised, class-balanced regression on five inputs."""
    app = CreditTables(spark, data_dir).application
    rows = ML.balanced_weights(logistic_inputs(app), credit.LABEL)
    coef, intercept = ML.fit_logistic(rows, LOGISTIC_FEATURES, credit.LABEL, "weight", credit.APP_KEY,
                                      C=credit.PENALTY_C)
    terms = list(zip(LOGISTIC_FEATURES, coef)) + [("intercept", intercept)]
    return spark.createDataFrame(terms, "term string, coefficient double")


def bundle_from_fit(state: FeatureState, coef: list[float], intercept: float) -> ModelBundle:
    """A bundle that scores imputed, unscaled features (scaling folded in from the state)."""
    feats = tuple(BundleFeature(f.position, f.feature, f.scaled, f.mean, f.std, c)
                  for f, c in zip(state.features, coef))
    return ModelBundle(feats, intercept)


def split_applicants(wide: DataFrame) -> DataFrame:
    """``wide`` with the ``side`` of each applicant; the same for every run over the same applicants."""
    return ML.stratified_split(wide, credit.APP_KEY, credit.LABEL, credit.TEST_SIZE, credit.SPLIT_SEED)


def score_stored(wide: DataFrame, state: FeatureState, bundle: ModelBundle) -> DataFrame:
    """The applicants of a stored feature table with their probability of default.

    Stored values are filled and scaled already, so the coefficients apply to them as they are.
    """
    linear = ModelBundle(tuple(BundleFeature(f.position, f.column, False, None, None, b.coefficient)
                               for f, b in zip(state.features, bundle.features)), bundle.intercept)
    return wide.select(credit.APP_KEY, credit.LABEL, linear.probability(col).alias("score"))


def fit_and_save(train: DataFrame, state: FeatureState, out_dir: str, C: float = credit.PENALTY_C) -> ModelBundle:
    """Fit the class-balanced regression on all rows of ``train`` and save bundle and state."""
    spark = train.sparkSession
    bundle = bundle_from_fit(state, *ML.fit_logistic(ML.balanced_weights(train, credit.LABEL), [f.column for f in state.features],
                                                     credit.LABEL, "weight", credit.APP_KEY, C=C))
    bundle.save(spark, f"{out_dir}/bundle")
    state.save(spark, f"{out_dir}/state")
    return bundle


def fit_and_score(wide: DataFrame, state: FeatureState, out_dir: str, C: float = credit.PENALTY_C):
    """Split the wide table, fit on the training side, score the test side, save the bundle."""
    spark = wide.sparkSession
    sided = split_applicants(wide)
    bundle = fit_and_save(sided.where(col("side") == "train"), state, out_dir, C)
    score_stored(sided.where(col("side") == "test"), state, bundle).write.mode("errorifexists").parquet(f"{out_dir}/holdout_scores")
    scores = spark.read.parquet(f"{out_dir}/holdout_scores")
    M.roc_auc(scores, credit.LABEL, "score").write.mode("errorifexists").parquet(f"{out_dir}/holdout_auc")
    return scores


def load_features(spark: SparkSession, features_dir: str) -> tuple[DataFrame, FeatureState]:
    """The wide table and the feature list that :func:`prepare_feature_table` stored."""
    try:
        return spark.read.parquet(f"{features_dir}/features"), FeatureState.load(spark, f"{features_dir}/state")
    except AnalysisException as missing:
        raise ValueError(f"no stored feature table in {features_dir}; prepare the features first") from missing


def train_stored_features(spark: SparkSession, features_dir: str, model_dir: str) -> DataFrame:
    """Train from a stored feature table alone and save the model; returns one row per feature."""
    fit_and_score(*load_features(spark, features_dir), model_dir)
    return spark.read.parquet(f"{model_dir}/bundle")


def evaluate_saved_model(spark: SparkSession, features_dir: str, model_dir: str, report_dir: str) -> DataFrame:
    """Report a saved model's quality on the applicants its training held out; nothing is fitted.

    The points of the ROC curve are written below ``report_dir``.
    """
    wide, _ = load_features(spark, features_dir)
    try:
        state, bundle = FeatureState.load(spark, f"{model_dir}/state"), ModelBundle.load(spark, f"{model_dir}/bundle")
    except AnalysisException as missing:
        raise ValueError(f"no saved model in {model_dir}; train it first") from missing
    held_out = split_applicants(wide).where(col("side") == "test")
    score_stored(held_out, state, bundle).write.mode("errorifexists").parquet(f"{report_dir}/scores")
    scores = spark.read.parquet(f"{report_dir}/scores")
    M.roc_curve(scores, credit.LABEL, "score").write.mode("errorifexists").parquet(f"{report_dir}/roc_curve")
    return evaluate_model(scores)


def tune_regularisation(wide: DataFrame, state: FeatureState, out_dir: str,
                        penalties: Sequence[float] = credit.PENALTY_CHOICES) -> DataFrame:
    """Choose ``C`` by cross-validation on the training side, and fit and save the model with it.

    One row per ``C`` with the mean and smallest AUC over the folds that hold both
    classes; ``chosen`` marks the largest mean, of equal ones the smaller ``C``.
    """
    train = split_applicants(wide).where(col("side") == "train").drop("side")
    aucs = ML.cross_validate(train, [f.column for f in state.features], credit.APP_KEY, credit.LABEL, penalties)
    found = {r["C"]: (r["mean"], r["least"]) for r in
             aucs.groupBy("C").agg(F.avg("auc").alias("mean"), F.min("auc").alias("least")).collect()}
    means = {C: found.get(C, (None, None))[0] for C in sorted(penalties)}
    chosen = max(means, key=lambda C: -1.0 if means[C] is None else means[C])
    fit_and_save(train, state, out_dir, chosen)
    rows = [(float(C), *found.get(C, (None, None)), C == chosen) for C in means]
    return wide.sparkSession.createDataFrame(rows, "C double, mean_auc double, min_auc double, chosen boolean")


def tune_regularisation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and store the features, then choose the penalty strength and save its model."""
    out = new_work_dir(spark, "tuned-model")
    t = CreditTables(spark, data_dir)
    wide, state = prepare_features(t.application, t.bureau, t.bureau_balance, t.previous)
    return tune_regularisation(store(wide, "features"), state, f"{out}/model")


def train_stored_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and store the features, then train from the stored table."""
    out = new_work_dir(spark, "stored-features")
    prepare_feature_table(spark, data_dir, f"{out}/features")
    return (train_stored_features(spark, f"{out}/features", f"{out}/model")
            .select(col("position").cast("int").alias("position"), "feature", "scaled", "mean", "std", "coefficient", "intercept"))


def evaluate_saved_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, train and save, then evaluate the saved model on its hold-out applicants."""
    out = new_work_dir(spark, "saved-model")
    prepare_feature_table(spark, data_dir, f"{out}/features")
    train_stored_features(spark, f"{out}/features", f"{out}/model")
    return evaluate_saved_model(spark, f"{out}/features", f"{out}/model", f"{out}/report")


def train_model(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Prepare features on all applicants, then split, fit and score the hold-out side."""
    t = CreditTables(spark, data_dir)
    wide, state = prepare_features(t.application, t.bureau, t.bureau_balance, t.previous)
    wide.write.mode("errorifexists").parquet(f"{out_dir}/features")
    return fit_and_score(spark.read.parquet(f"{out_dir}/features"), state, out_dir)


def train_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out applicants with their predicted probability of default."""
    return train_model(spark, data_dir, new_work_dir(spark, "train-model"))


def train_model_leak_free_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As train_model, but medians, column choice and scaling are fitted on the training side only."""
    out = new_work_dir(spark, "train-leak-free")
    t = CreditTables(spark, data_dir)
    app = t.application
    sides = ML.stratified_split(app.select(credit.APP_KEY, credit.LABEL), credit.APP_KEY, credit.LABEL,
                                credit.TEST_SIZE, credit.SPLIT_SEED).select(credit.APP_KEY, "side")
    sides.write.mode("errorifexists").parquet(f"{out}/sides")
    sides = spark.read.parquet(f"{out}/sides")
    joined = store(joined_features(app, t.bureau, t.bureau_balance, t.previous, {}), "joined-features")
    train_joined = joined.join(sides.where(col("side") == "train"), credit.APP_KEY, "left_semi")
    levels = PP.level_counts(train_joined, PP.string_columns(train_joined, ID_AND_LABEL))
    state = fit_feature_state(train_joined, levels)
    wide = state.apply(PP.one_hot_encode(joined, levels))
    wide.write.mode("errorifexists").parquet(f"{out}/features")
    return fit_and_score(spark.read.parquet(f"{out}/features"), state, out)


def score_new_applicants(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score applicants with a saved state and bundle, refitting nothing."""
    t = CreditTables(spark, data_dir)
    state = FeatureState.load(spark, f"{model_dir}/state")
    bundle = ModelBundle.load(spark, f"{model_dir}/bundle")
    joined = joined_features(t.application, t.bureau, t.bureau_balance, t.previous, state.ext_medians)
    encoded = PP.one_hot_encode(joined, state.levels())
    imputed = FeatureState(state.ext_medians, tuple(
        type(f)(f.position, f.feature, f.fill_value, False, None, None, f.source, f.level, f.column)
        for f in state.features)).apply(encoded)
    return imputed.select(credit.APP_KEY, credit.LABEL,
                          bundle.probability(lambda n: col(state.features[bundle.names.index(n)].column))
                          .alias("score"))


def score_new_applicants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train once, then score every applicant from the saved state and bundle alone."""
    out = new_work_dir(spark, "trained-model")
    train_model(spark, data_dir, out)
    return score_new_applicants(spark, data_dir, out)


def evaluate_trained_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train as train_model, then report the trained model's quality on its hold-out applicants.

    One row per metric, as in the stored model's report: exact AUC, recall and
    precision at 0.30, the four confusion counts and the shares of each
    evaluation-policy decision.
    """
    scores = train_model(spark, data_dir, new_work_dir(spark, "trained-evaluation"))
    return evaluate_model(scores)
