"""Name-based category prediction for products whose category code is missing from the ERP."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.dataset import Dataset
from starloom.plans.star import PRODUCT

# Feature hashing fixes the weights per category, regardless of product count or vocabulary size.
WORD_BUCKETS = 2**15
# A token that occurs in only one category is a strong signal, so smoothing is light.
SMOOTHING = 0.01
TEST_SPLIT_MODULUS = 5


def _words() -> Column:
    """Build tokens from the product name, the product line and the cost's order of magnitude."""
    name = F.lower(F.coalesce("product_name", F.lit("")))
    magnitude = F.floor(F.log2(F.greatest("cost", F.lit(1))))
    tags = [
        F.format_string("line:%s", "product_line"),
        F.format_string("cost:%d", magnitude),
    ]
    return F.array_union(
        F.regexp_extract_all(name, F.lit(r"[\p{L}\p{N}]+"), 0), F.array(*tags)
    )


def predict_categories(products: DataFrame, is_training: Column) -> DataFrame:
    """Add ``predicted_category`` using naive Bayes, or null if there are no training rows."""
    tokenized = products.withColumn("words", _words())
    training = tokenized.filter(is_training)
    if training.isEmpty():
        return products.withColumn("predicted_category", F.lit(None).cast("string"))
    stages = [
        StringIndexer(inputCol="category", outputCol="label"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    indexer, hashing_tf, classifier = Pipeline(stages=stages).fit(training).stages
    category = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
    predictions = classifier.transform(hashing_tf.transform(tokenized))
    return predictions.select(*products.columns, category.alias("predicted_category"))


def predict_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict a category for every product, holding out every fifth product as a test set."""
    split = (
        F.when(F.isnull("category"), "unlabelled")
        .when(F.col("product_key") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    products = (
        Dataset.open(spark, source_dir)
        .star.dimension(PRODUCT)
        .withColumn("split", split)
    )
    predictions = predict_categories(products, F.col("split") == "train")
    return predictions.select("product_key", "category", "split", "predicted_category")
