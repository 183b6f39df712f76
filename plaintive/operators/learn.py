"""Text classifiers for complaint labels (Spark ML).

Tokens are runs of Unicode letters and digits, lower-cased, hashed into a
binary sparse vector and weighted by IDF; a multinomial logistic regression
is fitted on top. Training and scoring are distributed Spark jobs, and the
model's size depends on the feature space, not on the number of complaints.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame


def text_classifier(text_col: str, label_col: str, num_features: int = 1 << 16,
                    reg_param: float = 0.05, max_iter: int = 30) -> Pipeline:
    tokens = RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern="[^\\p{L}\\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features, binary=True)
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=2)
    index = StringIndexer(inputCol=label_col, outputCol="_label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                            probabilityCol="_prob", rawPredictionCol="_raw",
                            family="multinomial", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[tokens, tf, idf, index, lr])


def fit(train: DataFrame, text_col: str, label_col: str) -> PipelineModel:
    return text_classifier(text_col, label_col).fit(train)


def predict(model: PipelineModel, texts: DataFrame, prediction_col: str) -> DataFrame:
    """Add ``prediction_col`` (a label string) to a frame holding the text column."""
    labels = model.stages[-2].labels
    out = model.transform(texts)
    return IndexToString(inputCol="_pred", outputCol=prediction_col, labels=labels).transform(out)
