"""Predicting a review's rating from its text and ids with Spark ML.

Words of the review and the tokens ``user:<id>`` and ``product:<id>`` are
hashed into one sparse feature vector (the hashing trick keeps the feature
space fixed however many users and products there are), weighted by IDF,
and a multinomial logistic regression learns the five ratings. How strongly it
is regularized is chosen on a validation part of the training reviews: the
strongest penalty whose accuracy there is within one standard error of the
best, so where texts and ids say little, the model falls back to the commonest
rating instead of learning noise. A stable fifth of the reviews, chosen by a
hash of ``review_id``, is held out of all this; every review gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.sources.tables import ShopData


def _with_tokens(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("_text", F.coalesce(F.col("review_text"), F.lit(""))).withColumn(
        "_ids", F.array(F.concat(F.lit("user:"), F.col("user_id").cast("string")),
                        F.concat(F.lit("product:"), F.col("product_id").cast("string")))
    )


#: Penalties to choose from, strongest first.
PENALTIES = (10.0, 1.0, 0.1, 0.01)


def feature_pipeline(features: int = 1 << 14) -> Pipeline:
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True)
    return Pipeline(stages=[
        words,
        SQLTransformer(statement="SELECT *, concat(_words, _ids) AS _tokens FROM __THIS__"),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=features),
        IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
    ])


def _classifier(penalty: float) -> LogisticRegression:
    return LogisticRegression(labelCol="label", featuresCol="features", maxIter=20, regParam=penalty, family="multinomial")


def choose_penalty(train: DataFrame) -> float:
    """The strongest penalty within one standard error of the best accuracy on a fifth of ``train``."""
    part = F.pmod(F.xxhash64("review_id", F.lit("validation")), F.lit(5)) == 0
    fitted, validation = train.where(~part), train.where(part)
    if fitted.isEmpty() or validation.isEmpty():
        return PENALTIES[0]
    found = {}
    for penalty in PENALTIES:
        scored = _classifier(penalty).fit(fitted).transform(validation)
        found[penalty] = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")), F.count(F.lit(1))).first()
    best, rows = max(found.values())
    error = (best * (1 - best) / rows) ** 0.5
    return next(penalty for penalty, (accuracy, _) in found.items() if accuracy >= best - error)


def held_out(review_id: str = "review_id", percent: int = 20):
    """True for the stable ``percent`` share of reviews kept out of training (by id hash)."""
    return F.pmod(F.xxhash64(review_id), F.lit(100)) < percent


def predict_review_rating(reviews: DataFrame) -> DataFrame:
    """Every review with its predicted rating; ``held_out`` marks reviews the model never saw.

    The model is trained on the other reviews, so accuracy over the held-out
    rows estimates accuracy on new reviews.
    """
    labelled = _with_tokens(reviews).withColumn("held_out", held_out()).withColumn(
        "label", (F.col("rating") - 1).cast("double")
    )
    train = labelled.where(~F.col("held_out") & F.col("rating").between(1, 5))
    features = feature_pipeline().fit(train)
    ready = features.transform(train).select("review_id", "label", "features").persist()
    try:
        model = _classifier(choose_penalty(ready)).fit(ready)
    finally:
        ready.unpersist()
    return model.transform(features.transform(labelled)).select(
        "review_id", "user_id", "product_id", "rating",
        (F.col("prediction") + 1).cast("int").alias("predicted_rating"), "held_out",
    )


def predict_review_rating_job(spark: SparkSession, source: str) -> DataFrame:
    return predict_review_rating(ShopData(spark, source).reviews)


def held_out_accuracy(predictions: DataFrame) -> float:
    scored = predictions.where("held_out")
    row = scored.agg(F.avg((F.col("rating") == F.col("predicted_rating")).cast("double")).alias("a")).first()
    return float(row["a"] or 0.0)
