"""Model jobs on shopper features: churn classifiers, spend regression, PCA, RFM segments.

Models are fitted with MLlib, which distributes each iteration (gradients,
centre sums, the Gram matrix) over the executors and returns only small
coefficient vectors to the driver. Jobs on shopper features read the written feature
table: the one at `features_path`, or one that they write themselves. Evaluation metrics are computed as Spark
aggregates; the ROC area is exact, from midranks of the scores.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.joins import attach_scalars
from shoplens.functions.hashing import unit_hash
from shoplens.operators.ranks import cumulative_by_value
from shoplens.plans.common import clean_income
from shoplens.plans.receipts import rfm_values
from shoplens.plans.shoppers import shopper_feature_table, spend_per_user
from shoplens.session import job_dir, materialize
from shoplens.sources.tables import load

CHURN_FEATURES = ["age", "income_z", "level_index", "events", "buys", "receipts", "spend", "tenure_days"]
PCA_FEATURES = ["age", "income_z", "events", "buys", "receipts", "spend", "tenure_days"]


def _scaled_pipeline(features: list[str], *stages) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            *stages,
        ]
    )


def feature_rows(spark: SparkSession, tables_dir: str, features_path: str | None) -> DataFrame:
    return spark.read.parquet(features_path) if features_path else shopper_feature_table(spark, tables_dir)


def churn_rows(spark: SparkSession, tables_dir: str, features_path: str | None = None) -> DataFrame:
    """Shopper features with the label and the 80/20 hash split."""
    f = feature_rows(spark, tables_dir, features_path)
    split = F.when(unit_hash("user_id", 42) < 0.2, "test").otherwise("train")
    return f.select("user_id", *[F.col(c).cast("double").alias(c) for c in CHURN_FEATURES],
                    F.col("churned").cast("double").alias("label"), split.alias("split"))


def binary_auc(df: DataFrame, score: str, label: str, by: list[str] | None = None) -> DataFrame:
    """Exact ROC area: the Mann-Whitney U of positive scores over n+ n-, ties counting one half."""
    by = by or []
    rows = df.select(*by, F.col(score).cast("double").alias("_s"), (F.col(label) == 1).alias("_pos"))
    cum = cumulative_by_value(rows, "_s", {"_c": F.count(F.lit(1)), "_cp": F.count_if(F.col("_pos"))}, by)
    rank = F.col("_c_below") + (F.col("_c") + 1) / 2.0
    g = cum.groupBy(*by) if by else cum.groupBy()
    t = g.agg(F.sum(rank * F.col("_cp")).alias("_rp"), F.first("_cp_total").alias("_np"), F.first("_c_total").alias("_n"))
    npos, nneg = F.col("_np").cast("double"), (F.col("_n") - F.col("_np")).cast("double")
    auc = F.when((npos > 0) & (nneg > 0), (F.col("_rp") - npos * (npos + 1) / 2) / (npos * nneg))
    return t.select(*by, auc.alias("auc"))


def _probability(df: DataFrame) -> DataFrame:
    return df.withColumn("probability", vector_to_array("probability")[1])


def churn_model_training(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, reg: float = 0.01, features_path: str | None = None
) -> DataFrame:
    """Fit a churn logistic regression on train rows; score every shopper. Saves the model."""
    rows = churn_rows(spark, tables_dir, features_path)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=200, tol=1e-10)
    model = _scaled_pipeline(CHURN_FEATURES, lr).fit(rows.where(F.col("split") == "train"))
    model.write().overwrite().save(model_path or os.path.join(job_dir(spark, "churn_model_training"), "model"))
    scored = _probability(model.transform(rows))
    return scored.select(
        "user_id", "split", "probability", (F.col("probability") >= 0.5).cast("int").alias("predicted")
    )


def classification_report(scored: DataFrame, label: str, predicted: str, probability: str) -> DataFrame:
    """Per class: confusion counts, precision, recall, F1; overall accuracy and exact ROC area."""
    y, p = F.col(label).cast("int"), F.col(predicted).cast("int")
    counts = scored.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(p == y).alias("_right"),
        *[F.count_if((y == k) & (p == k)).alias(f"tp{k}") for k in (0, 1)],
        *[F.count_if((y != k) & (p == k)).alias(f"fp{k}") for k in (0, 1)],
        *[F.count_if((y == k) & (p != k)).alias(f"fn{k}") for k in (0, 1)],
    )
    auc = binary_auc(scored, probability, label)
    j = attach_scalars(counts, auc)
    per_class = F.array(
        *[
            F.struct(F.lit(k).alias("class"), F.col(f"tp{k}").alias("tp"), F.col(f"fp{k}").alias("fp"), F.col(f"fn{k}").alias("fn"))
            for k in (0, 1)
        ]
    )
    long = j.select(F.explode(per_class).alias("c"), "_n", "_right", "auc").select("c.*", "_n", "_right", "auc")
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    f1 = F.when(precision.isNotNull() & recall.isNotNull() & (precision + recall > 0), 2 * precision * recall / (precision + recall))
    return long.select(
        F.col("class").cast("int"), "tp", "fp", "fn", precision.alias("precision"), recall.alias("recall"),
        f1.alias("f1"), (F.col("_right") / F.col("_n")).alias("accuracy"), "auc",
    )


def churn_model_evaluation(spark: SparkSession, tables_dir: str, features_path: str | None = None) -> DataFrame:
    """Held-out quality of the churn model: confusion counts, precision, recall, F1, accuracy, AUC."""
    scored = churn_model_training(spark, tables_dir, features_path=features_path).where(F.col("split") == "test")
    labels = load(spark, tables_dir, "shoppers").select("user_id", "churned")
    return classification_report(scored.join(labels, "user_id"), "churned", "predicted", "probability")


def churn_forest_importance(spark: SparkSession, tables_dir: str, seed: int = 7, features_path: str | None = None) -> DataFrame:
    """Random forest (50 trees, depth 6) feature importances and its test ROC area."""
    rows = churn_rows(spark, tables_dir, features_path)
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=50, maxDepth=6, seed=seed)
    model = _scaled_pipeline(CHURN_FEATURES, rf).fit(rows.where(F.col("split") == "train"))
    imp = model.stages[-1].featureImportances.toArray().tolist()
    test = _probability(model.transform(rows.where(F.col("split") == "test")))
    auc = binary_auc(test, "probability", "label")
    table = spark.createDataFrame(list(zip(CHURN_FEATURES, [float(v) for v in imp])), "feature string, importance double")
    return attach_scalars(table, auc).select("feature", "importance", F.col("auc").alias("test_auc"))


def churn_cross_validation(
    spark: SparkSession, tables_dir: str, regs=(0.0, 0.01, 0.1, 1.0), model_path: str | None = None, features_path: str | None = None
) -> DataFrame:
    """Five-fold cross-validated ROC area per L2 penalty on train rows; refits and saves the best."""
    rows = churn_rows(spark, tables_dir, features_path).where(F.col("split") == "train")
    rows = rows.withColumn("fold", F.floor(5 * unit_hash("user_id", 7)).cast("int"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0, maxIter=200)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(regs)).build()
    cv = CrossValidator(
        estimator=_scaled_pipeline(CHURN_FEATURES, lr),
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC", numBins=0),
        foldCol="fold",
        numFolds=5,
        parallelism=2,
    )
    model = cv.fit(rows)
    metrics = [float(m) for m in model.avgMetrics]
    reg_values = [pm[lr.regParam] for pm in grid]
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -reg_values[i]))
    model.bestModel.write().overwrite().save(model_path or os.path.join(job_dir(spark, "churn_cross_validation"), "best_model"))
    data = [(float(reg_values[i]), metrics[i], i == best) for i in range(len(metrics))]
    return spark.createDataFrame(data, "reg_param double, mean_auc double, best boolean")


def spend_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers with valid income and birth year, their spend (0 when none) and regressors."""
    s = load(spark, tables_dir, "shoppers").select(
        "user_id",
        (clean_income() / 1000.0).alias("income_k"),
        F.when(F.col("birth_year").between(1920, 2010), 2026 - F.col("birth_year")).cast("double").alias("age"),
    ).where(F.col("income_k").isNotNull() & F.col("age").isNotNull())
    return s.join(spend_per_user(spark, tables_dir), "user_id", "left").select(
        "user_id", "income_k", "age", F.coalesce("spend", F.lit(0.0)).alias("spend")
    )


def _fit_spend(rows: DataFrame):
    assembled = VectorAssembler(inputCols=["income_k", "age"], outputCol="features").transform(rows)
    lr = LinearRegression(featuresCol="features", labelCol="spend", solver="normal", regParam=0.0, fitIntercept=True)
    return lr.fit(assembled), assembled


def spend_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS of spend on income (thousands) and age, with standard errors and t values."""
    model, _ = _fit_spend(spend_rows(spark, tables_dir))
    s = model.summary
    se, tv = list(s.coefficientStandardErrors), list(s.tValues)
    coefs = [float(model.intercept)] + [float(c) for c in model.coefficients]
    terms = ["intercept", "income_k", "age"]
    ses = [se[-1]] + se[:-1]
    tvs = [tv[-1]] + tv[:-1]
    data = [(t, coefs[i], float(ses[i]), float(tvs[i]), int(s.numInstances)) for i, t in enumerate(terms)]
    return spark.createDataFrame(data, "term string, estimate double, std_error double, t_value double, n long")


def spend_regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and R^2 of the spend regression on its own rows."""
    model, assembled = _fit_spend(spend_rows(spark, tables_dir))
    pred = model.transform(assembled)
    res = F.col("spend") - F.col("prediction")
    m = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(res)).alias("mae"),
        F.sqrt(F.avg(res * res)).alias("rmse"),
        F.sum(res * res).alias("_sse"),
        (F.var_pop("spend") * F.count(F.lit(1))).alias("_sst"),
    )
    return m.select("n", "mae", "rmse", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


def shopper_activity_pca(spark: SparkSession, tables_dir: str, k: int = 3, features_path: str | None = None) -> DataFrame:
    """Leading principal components of the standardized activity features.

    MLlib computes the covariance of the standardized features (the correlation
    matrix) with one distributed pass; only the 7 x 7 matrix and its eigenvectors
    reach the driver.
    """
    f = feature_rows(spark, tables_dir, features_path).select(*[F.col(c).cast("double") for c in PCA_FEATURES])
    model = _scaled_pipeline(PCA_FEATURES, PCA(k=k, inputCol="features", outputCol="pcs")).fit(f)
    pca = model.stages[-1]
    pc = pca.pc.toArray()
    explained = pca.explainedVariance.toArray()
    data = []
    for j in range(k):
        col = [float(v) for v in pc[:, j]]
        sign = 1.0 if max(col, key=abs) >= 0 else -1.0
        for name, v in zip(PCA_FEATURES, col):
            data.append((j + 1, name, sign * v, float(explained[j])))
    return spark.createDataFrame(data, "component int, feature string, loading double, explained double")


def kmeans_segments(points: DataFrame, features: list[str], k: int, seed: int) -> DataFrame:
    """Add `segment` and `distance` (to the segment's mean) by k-means, run until its centres rest.

    One aggregation checks that all k segments have members and that no point is nearer to
    another segment's mean; anything else is an error.
    """
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(points)
    kmeans = KMeans(k=k, seed=seed, maxIter=1000, tol=1e-12, featuresCol="_features", predictionCol="segment")
    found = materialize(kmeans.fit(assembled).transform(assembled).drop("_features"))
    means = found.groupBy("segment").agg(*[F.avg(f).alias(f) for f in features]).collect()
    to_mean = {m["segment"]: sum((F.col(f) - F.lit(m[f])) ** 2 for f in features) for m in means}
    own = F.coalesce(*[F.when(F.col("segment") == s, d) for s, d in to_mean.items()])
    if len(means) < k or not found.where(own > F.array_min(F.array(*to_mean.values())) + 1e-9).isEmpty():
        raise RuntimeError(f"k-means found no {k} segments at rest")
    return found.withColumn("distance", F.sqrt(own))


def rfm_kmeans_segments(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 11) -> DataFrame:
    """Four k-means segments of buying shoppers on standardized recency, log frequency, log monetary."""
    v = rfm_values(load(spark, tables_dir, "receipts")).select(
        "user_id",
        F.col("recency_days").cast("double").alias("r"),
        F.log1p("frequency").alias("f"),
        F.log1p("monetary").alias("m"),
    )
    stats = v.agg(*[x for c in "rfm" for x in (F.avg(c).alias(f"mu_{c}"), F.stddev_samp(c).alias(f"sd_{c}"))])
    z = attach_scalars(v, stats).select(
        "user_id", *[F.when(F.col(f"sd_{c}") > 0, (F.col(c) - F.col(f"mu_{c}")) / F.col(f"sd_{c}")).otherwise(0.0).alias(c) for c in "rfm"]
    )
    return kmeans_segments(materialize(z), list("rfm"), k, seed).select("user_id", "segment", "distance")
