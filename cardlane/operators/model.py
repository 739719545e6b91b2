"""Fraud model: training on labelled outcomes, scoring with a saved model, rule recalibration.

Training and scoring stay in the JVM (MLlib pipelines); the model is a saved
``PipelineModel`` that any job can load by path. A classifier trained elsewhere may come as a pickled
object with ``predict_proba``, which Python workers apply to batches of rows.
"""

from __future__ import annotations

import logging
import pickle

import pandas as pd
from pyspark import Broadcast
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlane import settings
from cardlane.functions import risk
from cardlane.operators.scoring import MODEL_FEATURES, model_inputs, outcomes

log = logging.getLogger(__name__)

MODEL_NAME = "fraud_gbt_v1"
OBJECT_SUFFIX = ".pkl"
#: The model features under the names that classifier objects know.
CLASSIFIER_FEATURES = ["is_high_value" if c == "is_high_risk_amount" else c for c in MODEL_FEATURES]
_TEMP = ["features", "rawPrediction", "probability", "prediction"]


def labelled(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Scored transactions that have an outcome, with ``label`` 1.0 for fraud."""
    return scored.join(outcomes(labels), "transaction_id", "inner").withColumn("label", F.col("is_fraud").cast("double"))


def fit(train: DataFrame, seed: int = 7, max_iter: int = 20, max_depth: int = 3) -> PipelineModel:
    """Gradient-boosted trees over the seven model features."""
    prepared, inputs = model_inputs(train)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=seed),
        ]
    )
    return pipeline.fit(prepared)


def fraud_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``fraud_probability`` (class-1 probability) and drops the model's work columns."""
    prepared, inputs = model_inputs(df)
    out = model.transform(prepared).withColumn("fraud_probability", vector_to_array(F.col("probability"))[1])
    return out.drop(*_TEMP, *inputs)


def auc(model: PipelineModel, test: DataFrame) -> float | None:
    """Area under the ROC curve on ``test``; None when it holds a single outcome class."""
    classes = test.agg(F.count_if(F.col("label") == 1.0).alias("p"), F.count_if(F.col("label") == 0.0).alias("n")).first()
    if not classes.p or not classes.n:
        return None
    prepared, _ = model_inputs(test)
    predicted = model.transform(prepared).withColumn("score", vector_to_array(F.col("probability"))[1])
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC").evaluate(predicted)


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> tuple[PipelineModel | Broadcast, str] | None:
    """The model saved at ``path`` and its name, or None when it does not load.

    A path that ends in ``.pkl`` leads to a classifier object (see ``load_classifier``). The name is
    the path's last element without that ending.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        if name.endswith(OBJECT_SUFFIX):
            return load_classifier(path), name.removesuffix(OBJECT_SUFFIX)
        return PipelineModel.load(path), name
    except Exception as exc:  # a missing or unreadable model falls back to the rules
        log.warning("could not load fraud model from %s: %s", path, exc)
        return None


def load_classifier(path: str) -> Broadcast:
    """A pickled classifier's file, sent to the executors once.

    The file may lie in any store that Spark reads. Unpickling runs code from the file, so load only
    files that you trust. It is tried here first: one that does not load, or has no
    ``predict_proba``, fails before any row is scored.
    """
    spark = SparkSession.active()
    file = bytes(spark.read.format("binaryFile").load(path).select("content").first().content)
    if not callable(getattr(pickle.loads(file), "predict_proba", None)):
        raise TypeError("the object has no predict_proba")
    return spark.sparkContext.broadcast({"file": file})


def classifier_probability(df: DataFrame, classifier: Broadcast) -> DataFrame:
    """Adds ``fraud_probability``, the second column of ``predict_proba`` over the features.

    The classifier gets a table with the columns ``CLASSIFIER_FEATURES``; flags are 0 or 1, null
    flags 0. A worker process unpickles it once and keeps it for its later tasks.
    """

    @F.pandas_udf("double")
    def probability(features: pd.DataFrame) -> pd.Series:
        kept = classifier.value
        if "object" not in kept:
            kept["object"] = pickle.loads(kept["file"])
        return pd.Series(kept["object"].predict_proba(features)[:, 1])

    kinds = dict(df.dtypes)
    columns = [F.coalesce(F.col(c).cast("int"), F.lit(0)) if kinds[c] == "boolean" else F.col(c) for c in MODEL_FEATURES]
    return df.withColumn("fraud_probability", probability(F.struct(*[c.alias(n) for c, n in zip(columns, CLASSIFIER_FEATURES)])))


def with_model_score(featured: DataFrame, model: PipelineModel | Broadcast, version: str) -> DataFrame:
    """Score with the model: uncapped class-1 probability, the shared labels, the model name."""
    probability = fraud_probability(model, featured) if isinstance(model, PipelineModel) else classifier_probability(featured, model)
    scored = probability.withColumnRenamed("fraud_probability", "fraud_score")
    return scored.withColumns(
        {
            "fraud_label": risk.fraud_label(F.col("fraud_score")),
            "fraud_model_version": F.lit(version),
            "triggered_rules": risk.triggered_rules(),
        }
    )


def rule_indicators(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """The five rule flags as 0/1 and the category risk, as model inputs."""
    signals = risk.rule_signals()
    cols = {f"_r_{name}": F.coalesce(cond.cast("double"), F.lit(0.0)) for name, cond in signals.items()}
    cols["_r_mcc_risk"] = F.coalesce(F.col("mcc_risk_score"), F.lit(settings.DEFAULT_RISK))
    return df.withColumns(cols), list(cols)


def calibrate(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Recalibrate the rule weights and the two label thresholds against outcomes.

    A logistic regression of the outcome on the six rule terms gives each term's weight of
    evidence; negative ones become 0 and the rest are scaled to the current total weight. The
    thresholds are then set so that the recalibrated score sends the same share of all scored
    transactions to review and to block as the current rules do, keeping queue sizes stable
    while reordering by measured risk.
    """
    spark = scored.sparkSession
    train, cols = rule_indicators(labelled(scored, labels))
    names = [n for n, _ in settings.RULE_WEIGHTS] + ["mcc_risk"]
    current = [w for _, w in settings.RULE_WEIGHTS] + [settings.MCC_RISK_WEIGHT]
    counts = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("p")).first()
    if counts.n and 0 < counts.p < counts.n:
        vec = VectorAssembler(inputCols=cols, outputCol="features").transform(train)
        lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100).fit(vec)
        coefs = [max(float(c), 0.0) for c in lr.coefficients]
    else:
        coefs = [0.0] * len(cols)
    total = sum(current)
    scale = total / sum(coefs) if sum(coefs) > 0 else 0.0
    calibrated = [c * scale if scale else w for c, w in zip(coefs, current)]

    everyone, _ = rule_indicators(scored)
    new_score = None
    for col, w in zip(cols, calibrated):
        term = F.col(col) * F.lit(w)
        new_score = term if new_score is None else new_score + term
    shares = scored.agg(
        F.avg((F.col("fraud_label") == "BLOCK").cast("double")).alias("block"),
        F.avg((F.col("fraud_label") != "ALLOW").cast("double")).alias("flag"),
    ).first()
    block_share, flag_share = (shares.block or 0.0), (shares.flag or 0.0)
    q = everyone.select(F.least(F.lit(1.0), new_score).alias("s")).agg(
        F.percentile_approx("s", [1.0 - block_share, 1.0 - flag_share], 10_000).alias("q")
    ).first()
    block_t = float(q.q[0]) if block_share > 0 and q.q else settings.BLOCK_THRESHOLD
    review_t = float(q.q[1]) if flag_share > 0 and q.q else settings.REVIEW_THRESHOLD
    block_t = max(block_t, review_t)  # where the rules block nothing yet, their old limit may be the lower one
    rows = [(f"weight:{n}", float(c), float(k), int(counts.n or 0)) for n, c, k in zip(names, current, calibrated)]
    rows += [
        ("threshold:review", settings.REVIEW_THRESHOLD, review_t, int(counts.n or 0)),
        ("threshold:block", settings.BLOCK_THRESHOLD, block_t, int(counts.n or 0)),
    ]
    return spark.createDataFrame(rows, "parameter string, current_value double, calibrated_value double, labelled_rows bigint")
