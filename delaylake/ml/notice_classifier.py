"""Text classifier for delay categories, trained on manually labelled notices."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.text import WORD_PATTERN
from delaylake.schemas import DELAY_CATEGORIES

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 2**15


def get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return each notice's ``reviewed_category``, or null where its valid labels disagree."""
    label = F.col("reviewed_category")
    unanimous_label = F.when(F.min(label) == F.max(label), F.min(label)).alias(
        "reviewed_category"
    )
    return (
        labels.filter(label.isin(*DELAY_CATEGORIES))
        .groupBy("doc_id")
        .agg(unanimous_label)
    )


def train(notices: DataFrame) -> PipelineModel:
    """Fit naive Bayes on binary bag-of-words features of ``doc_text``. Training is non-iterative.

    Complement naive Bayes (Rennie et al., 2003) reduces the bias from class imbalance.
    """
    label_indexer = StringIndexer(
        inputCol="reviewed_category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(notices)
    stages = [
        RegexTokenizer(
            inputCol="doc_text", outputCol="words", pattern=WORD_PATTERN, gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(modelType="complement"),
        IndexToString(
            inputCol="prediction",
            outputCol="delay_category",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(
        label_indexer.transform(notices.fillna("", ["doc_text"]))
    )


def classify(model: PipelineModel, notices: DataFrame) -> DataFrame:
    """Add each notice's predicted ``delay_category`` and drop its ``doc_text``."""
    predictions = model.transform(notices.fillna("", ["doc_text"]))
    return predictions.select(*notices.drop("doc_text").columns, "delay_category")
