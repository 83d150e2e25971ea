"""Compare the model in use with a retrained one and with a challenger before one goes live.

The challenger is a random forest: a feature's effect may depend on the others, and
fitting takes about as many passes over the rows as its trees are deep.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import credit
from loanlens.functions.columns import col
from loanlens.operators import model as ML
from loanlens.operators.metrics import roc_auc
from loanlens.plans.evaluation import score_applicants
from loanlens.plans.preparation import FeatureState, prepare_features
from loanlens.plans.training import fit_and_save, score_stored, split_applicants
from loanlens.session import new_work_dir, store
from loanlens.sources.tables import CreditTables

MODELS = ("frozen", "retrained", "challenger")
TREES, DEPTH, LEAF_ROWS = 100, 8, 20


def slots(wide: DataFrame, state: FeatureState, *more: str) -> DataFrame:
    """Id, label and features under plain names, which feature names with dots or spaces are not."""
    return wide.select(credit.APP_KEY, credit.LABEL, *more, *[col(f.column).alias(f"x{i}") for i, f in enumerate(state.features)])


def fit_challenger(train: DataFrame, state: FeatureState, seed: int = credit.SPLIT_SEED) -> PipelineModel:
    """A class-balanced random forest on prepared features."""
    assembler = VectorAssembler(inputCols=[f"x{i}" for i in range(len(state.features))], outputCol="x")
    # with node ids kept, a pass over the rows need not follow all trees from their roots again
    forest = RandomForestClassifier(featuresCol="x", labelCol=credit.LABEL, weightCol="weight", numTrees=TREES, maxDepth=DEPTH,
                                    minInstancesPerNode=LEAF_ROWS, seed=seed, cacheNodeIds=True)
    rows = assembler.transform(slots(ML.balanced_weights(train, credit.LABEL), state, "weight"))
    return PipelineModel([assembler, forest.fit(rows)])


def score_challenger(wide: DataFrame, state: FeatureState, model: PipelineModel) -> DataFrame:
    return model.transform(slots(wide, state)).select(credit.APP_KEY, vector_to_array("probability")[1].alias("challenger_score"))


def compare_models(frozen: DataFrame, wide: DataFrame, state: FeatureState, out_dir: str) -> DataFrame:
    """The held-out applicants of ``wide`` with the scores of all three models, and the best one's name.

    ``frozen`` holds every applicant's ``score`` from the model in use. Saved below ``out_dir``: the two
    fitted models (``retrained``, ``challenger``), the scores, and ``champion`` with each model's
    AUC on the held-out applicants. Without both classes among them, the model in use stays.
    """
    spark = wide.sparkSession
    sided = split_applicants(wide)
    train, held_out = [sided.where(col("side") == side) for side in ("train", "test")]
    retrained = fit_and_save(train, state, f"{out_dir}/retrained")
    fit_challenger(train, state).save(f"{out_dir}/challenger")
    (score_stored(held_out, state, retrained).withColumnRenamed("score", "retrained_score")
     .join(frozen.select(credit.APP_KEY, col("score").alias("frozen_score")), credit.APP_KEY)
     .join(score_challenger(held_out, state, PipelineModel.load(f"{out_dir}/challenger")), credit.APP_KEY)
     .write.parquet(f"{out_dir}/scores"))
    scores = spark.read.parquet(f"{out_dir}/scores")
    long = scores.unpivot([credit.LABEL], [f"{m}_score" for m in MODELS], "model", "score")
    aucs = {r["model"].removesuffix("_score"): r["auc"] for r in roc_auc(long, credit.LABEL, "score", ["model"]).collect()}
    champion = max(MODELS, key=lambda m: -1.0 if aucs.get(m) is None else aucs[m])
    (spark.createDataFrame([(m, aucs.get(m), m == champion) for m in MODELS], "model string, auc double, champion boolean")
     .coalesce(1).write.parquet(f"{out_dir}/champion"))
    return scores.select(credit.APP_KEY, credit.LABEL, *[f"{m}_score" for m in MODELS], F.lit(champion).alias("champion"))


def champion_challenger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frozen, retrained and challenger scores of the held-out applicants, and the model that should go live."""
    t = CreditTables(spark, data_dir)
    wide, state = prepare_features(t.application, t.bureau, t.bureau_balance, t.previous)
    return compare_models(score_applicants(t), store(wide, "features"), state, new_work_dir(spark, "champion"))
