"""Line-item risk models trained with Spark ML.

Both models hold out lines whose order key is divisible by 5 and train on the
rest.  Features are assembled with built-in expressions and Spark ML
transformers, training is distributed logistic regression, and the fitted
pipeline is saved under the session's shared work folder so a scoring job
can load it later.  Scores are the predicted probability of the positive
class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import without_repeats
from ..session import scratch_path, work_root
from ..sources.tables import distinct_orders, read_table

HOLDOUT_MODULUS = 5


def is_holdout(order_key: str = "l_orderkey"):
    return F.pmod(F.col(order_key), F.lit(HOLDOUT_MODULUS)) == 0


def _pipeline(categorical: list[str], numeric: list[str]) -> Pipeline:
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}__i" for c in categorical], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}__i" for c in categorical], outputCols=[f"{c}__v" for c in categorical],
                        handleInvalid="keep")
    raw = VectorAssembler(inputCols=[*numeric, *[f"{c}__v" for c in categorical]], outputCol="raw_features",
                          handleInvalid="keep")
    scale = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[idx, enc, raw, scale, lr])


def train_and_score(
    labelled: DataFrame, categorical: list[str], numeric: list[str], model_path: str
) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split, save the model, score the held-out split.

    The rows are stored first, since fitting reads them several times.
    """
    spark = labelled.sparkSession
    path = scratch_path(spark, "labelled-lines")
    labelled.write.parquet(path)
    labelled = spark.read.parquet(path)
    train = labelled.where(~is_holdout())
    test = labelled.where(is_holdout())
    model = _pipeline(categorical, numeric).fit(train)
    model.write().overwrite().save(model_path)
    # The saved model leaves out the training summary.  That one holds the session, which cannot be sent to
    # tasks any more once the session has observed a write.
    model = PipelineModel.load(model_path)
    scored = model.transform(test).withColumn("score", vector_to_array("probability")[1])
    return model, scored


def _numeric(c: str, expr=None):
    return F.coalesce((expr if expr is not None else F.col(c)).cast("double"), F.lit(0.0)).alias(c)


def distinct_lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each distinct line with its order, if there is one.

    A task holds fingerprints or orders in memory, but no whole lines: repeats are told by fingerprint first, and the join
    looks orders up in a hash table instead of sorting the lines.
    """
    work_root(lines.sparkSession)
    return without_repeats(lines).join(orders.hint("shuffle_hash"), F.col("l_orderkey") == F.col("o_orderkey"), "left")


def return_risk_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score held-out received lines by the risk that they are returned."""
    lines = read_table(spark, folder, "order_lines").where(F.col("l_returnflag").isin("R", "A"))
    orders = distinct_orders(read_table(spark, folder, "order_headers"), columns=["o_orderkey", "o_orderstatus", "o_orderpriority"])
    j = distinct_lines_with_orders(lines, orders)
    feats = j.select(
        "l_orderkey", "l_linenumber", "l_returnflag",
        (F.col("l_returnflag") == "R").cast("double").alias("label"),
        F.coalesce("l_shipmode", F.lit("?")).alias("l_shipmode"),
        F.coalesce("l_shipinstruct", F.lit("?")).alias("l_shipinstruct"),
        F.coalesce("o_orderstatus", F.lit("?")).alias("o_orderstatus"),
        F.coalesce("o_orderpriority", F.lit("?")).alias("o_orderpriority"),
        _numeric("days_late", F.datediff("l_receiptdate", "l_commitdate")),
        _numeric("is_late", F.col("l_receiptdate") > F.col("l_commitdate")),
        _numeric("transit_days", F.datediff("l_receiptdate", "l_shipdate")),
        _numeric("l_quantity"), _numeric("l_discount"), _numeric("l_tax"), _numeric("l_extendedprice"),
    )
    path = model_path or scratch_path(spark, "return-risk-model")
    _, scored = train_and_score(
        feats,
        ["l_shipmode", "l_shipinstruct", "o_orderstatus", "o_orderpriority"],
        ["days_late", "is_late", "transit_days", "l_quantity", "l_discount", "l_tax", "l_extendedprice"],
        path,
    )
    return scored.select("l_orderkey", "l_linenumber", "l_returnflag", "score")


def late_delivery_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Predict at order time whether a line will be received after its commit date.

    Only facts known when the order is placed are used: ship mode and
    instruction, quantity, discount, tax, the commit date's lead over the
    order date, the order priority and calendar position.
    """
    lines = read_table(spark, folder, "order_lines").where(F.col("l_receiptdate").isNotNull())
    orders = distinct_orders(read_table(spark, folder, "order_headers"), columns=["o_orderkey", "o_orderdate", "o_orderpriority"])
    j = distinct_lines_with_orders(lines, orders)
    lead = F.datediff("l_commitdate", "o_orderdate")
    feats = j.select(
        "l_orderkey", "l_linenumber",
        (F.col("l_receiptdate") > F.col("l_commitdate")).alias("is_late"),
        (F.col("l_receiptdate") > F.col("l_commitdate")).cast("double").alias("label"),
        F.coalesce("l_shipmode", F.lit("?")).alias("l_shipmode"),
        F.coalesce("l_shipinstruct", F.lit("?")).alias("l_shipinstruct"),
        F.coalesce("o_orderpriority", F.lit("?")).alias("o_orderpriority"),
        _numeric("commit_lead", lead),
        _numeric("commit_lead_sq", lead * lead),
        _numeric("lead_known", lead.isNotNull()),
        _numeric("l_quantity"), _numeric("l_discount"), _numeric("l_tax"),
        _numeric("commit_month", F.month("l_commitdate")),
    )
    path = model_path or scratch_path(spark, "late-delivery-model")
    _, scored = train_and_score(
        feats,
        ["l_shipmode", "l_shipinstruct", "o_orderpriority"],
        ["commit_lead", "commit_lead_sq", "lead_known", "l_quantity", "l_discount", "l_tax", "commit_month"],
        path,
    )
    return scored.select("l_orderkey", "l_linenumber", "is_late", "score")


def roc_auc(scored: DataFrame, label: str, score: str = "score") -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label`` (ties count half)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    df = scored.select(F.col(score).alias("rawPrediction"), F.col(label).cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(df)
