"""A trained five-class sentiment model, usable wherever the lexicon scorer is.

The model is a Spark ML pipeline: word and word-pair tokens of the cleaned
text, hashed term frequencies weighted by IDF, and multinomial logistic
regression over the five classes. Training and scoring are distributed Spark
ML jobs; the fitted pipeline is saved as a folder and loaded once by the
driver, and its coefficients travel with each task, not with each row.

Spark stores the coefficients of a model with unused hash buckets sparse by
class and then walks all of them for every sentence. :func:`linear_classes`
looks up only the sentence's own terms, a batch of sentences at a time.

Posts are scored by the same longest-sentence rule as the lexicon scorer:
:class:`ModelScorer` classifies the one chosen sentence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sentiment import WORD_TOKEN

INPUT_COL = "_model_text"
LABEL_COL = "_model_label"
PREDICTION_COL = "_model_prediction"


def sentiment_pipeline(num_features: int = 1 << 16, reg_param: float = 0.02, max_iter: int = 50) -> Pipeline:
    tokens = RegexTokenizer(inputCol=INPUT_COL, outputCol="_m_words", pattern=WORD_TOKEN, gaps=False,
                            toLowercase=True)
    pairs = NGram(n=2, inputCol="_m_words", outputCol="_m_pairs")
    both = SQLTransformer(statement="SELECT *, concat(_m_words, _m_pairs) AS _m_terms FROM __THIS__")
    tf = HashingTF(inputCol="_m_terms", outputCol="_m_tf", numFeatures=num_features)
    idf = IDF(inputCol="_m_tf", outputCol="_m_features", minDocFreq=1)
    lr = LogisticRegression(featuresCol="_m_features", labelCol=LABEL_COL, predictionCol=PREDICTION_COL,
                            probabilityCol="_m_probability", rawPredictionCol="_m_raw",
                            family="multinomial", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[tokens, pairs, both, tf, idf, lr])


def train(examples: DataFrame, text_col: str, label_col: str, **params) -> PipelineModel:
    """Fit the pipeline on ``(text, label 0..4)`` examples."""
    data = examples.select(F.col(text_col).alias(INPUT_COL), F.col(label_col).cast("double").alias(LABEL_COL))
    return sentiment_pipeline(**params).fit(data)


def linear_classes(model: LogisticRegressionModel):
    """A function of a sparse vector's fields that gives the class with the largest margin, as the model predicts it."""
    weights, intercepts = model.coefficientMatrix.toArray(), model.interceptVector.toArray()

    @F.arrow_udf("int")
    def predicted(vectors: pa.Array) -> pa.Array:
        indices, values = vectors.field("indices"), vectors.field("values")
        rows = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
        terms, amounts = indices.flatten().to_numpy(), values.flatten().to_numpy()
        margins = [np.bincount(rows, amounts * of_class[terms], len(vectors)) for of_class in weights]
        return pa.array(np.argmax(np.array(margins) + intercepts[:, None], axis=0), pa.int32())

    return predicted


class ModelScorer:
    """Scores sentences with a fitted pipeline; same interface as the lexicon scorer."""

    def __init__(self, model: PipelineModel):
        *features, classifier = model.stages
        self.features, self.predicted = PipelineModel(features), linear_classes(classifier)

    @classmethod
    def load(cls, path: str) -> "ModelScorer":
        return cls(PipelineModel.load(path))

    def add_class(self, rows: DataFrame, sentence_col: str, out_col: str, key: list[str]) -> DataFrame:
        """Add ``out_col``: the predicted class of ``sentence_col`` (null sentence gives null)."""
        # A generated row, so that the sentence is chosen once, not wherever the pipeline refers to it.
        once = rows.select("*", F.inline(F.array(F.struct(F.col(sentence_col).alias("_m_sentence")))))
        staged = self.features.transform(once.withColumn(INPUT_COL, F.coalesce(F.col("_m_sentence"), F.lit(""))))
        scored = staged.withColumn(PREDICTION_COL, self.predicted(F.unwrap_udt("_m_features")))
        cls = F.when(F.col("_m_sentence").isNotNull(), F.col(PREDICTION_COL))
        helper = [c for c in scored.columns if c.startswith("_m_") or c in (INPUT_COL, PREDICTION_COL)]
        return scored.withColumn(out_col, cls).drop(*helper)
