"""A fraud classifier trained on the scored transactions with Spark ML.

Features are the model's own signals (amount, balances, drain ratio, rolling
mean, velocity, flag, type).  Rows split into training and held-out sets by a
hash of the transaction id, so the split is stable across runs; fraud is
rare, so training rows are weighted to balance the classes.  Training and
scoring run on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = (
    "log_amount",
    "log_old_balance",
    "log_new_balance",
    "drain_ratio",
    "spike_ratio",
    "velocity",
    "is_flagged_fraud",
    "empties_balance",
)
HOLDOUT_BUCKETS = 5  # one in five rows is held out


def _features(scored: DataFrame) -> DataFrame:
    def log1p(c):
        return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))

    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    avg = F.col("avg_last_10_txns").cast("double")
    return scored.select(
        "*",
        log1p("amount").alias("log_amount"),
        log1p("old_balance_orig").alias("log_old_balance"),
        log1p("new_balance_orig").alias("log_new_balance"),
        F.coalesce(F.col("balance_drain_ratio").cast("double"), F.lit(0.0)).alias("drain_ratio"),
        F.coalesce(amount / F.when(avg > 0, avg), F.lit(0.0)).alias("spike_ratio"),
        F.coalesce(F.col("txn_count_last_hour").cast("double"), F.lit(0.0)).alias("velocity"),
        F.coalesce(F.col("is_flagged_fraud").cast("double"), F.lit(0.0)).alias("is_flagged_fraud_d"),
        F.coalesce((F.col("new_balance_orig") == 0).cast("double"), F.lit(0.0)).alias("empties_balance"),
        F.coalesce(F.col("type"), F.lit("UNKNOWN")).alias("type_key"),
        (F.abs(F.xxhash64(F.coalesce("transaction_id", F.lit("")))) % HOLDOUT_BUCKETS == 0).alias("held_out"),
    ).drop("is_flagged_fraud").withColumnRenamed("is_flagged_fraud_d", "is_flagged_fraud")


def train_and_score(scored: DataFrame, max_iter: int = 50):
    """Fit on labelled training rows; return (scores, held-out AUC).

    scores: transaction_id, is_fraud, held_out, fraud_probability for every
    row.  Pass ``scored`` as a written table: training scans it several times.
    """
    data = _features(scored)
    labelled = data.where(F.col("is_fraud").isin(0, 1)).withColumn("label", F.col("is_fraud").cast("double"))
    train = labelled.where(~F.col("held_out"))
    rate = train.agg(F.avg("label")).first()[0] or 0.0
    pos_w = 0.5 / rate if rate > 0 else 1.0
    neg_w = 0.5 / (1 - rate) if rate < 1 else 1.0
    train = train.withColumn("weight", F.when(F.col("label") == 1, pos_w).otherwise(neg_w))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="type_key", outputCol="type_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC, "type_vec"], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter),
        ]
    )
    model = pipeline.fit(train)
    predicted = model.transform(data)
    test = model.transform(labelled.where(F.col("held_out")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    scores = predicted.select(
        "transaction_id",
        "is_fraud",
        "held_out",
        vector_to_array("probability")[1].alias("fraud_probability"),
    )
    return scores, auc
