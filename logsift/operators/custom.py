"""Scoring with a caller-supplied model, loaded once per Python worker.

A caller brings any model that maps a batch of texts to class probabilities: an exported
neural network run through ONNX Runtime, or anything else with the same shape. ``predict_batch_udf`` hands Arrow batches of text to the model
and caches the loaded model in each Python worker, so loading happens once per worker, not
once per row or per batch. Only the text column crosses into Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BATCH_SIZE = 4096

PredictFn = Callable[[np.ndarray], np.ndarray]


@dataclass
class CustomModel:
    """A model given as a loader: ``make_predict_fn()`` returns ``predict(texts) -> probs``.

    ``predict`` takes a 1-d array of strings and returns an (n, len(classes)) array of
    probabilities in ``classes`` order.
    """

    make_predict_fn: Callable[[], PredictFn]
    classes: list[str]
    batch_size: int = DEFAULT_BATCH_SIZE

    def score(self, df: DataFrame, text_col: str = "log") -> DataFrame:
        """Add ``probabilities``, ``prediction`` (first largest) and ``confidence``."""
        return classify_custom(df, self, text_col)


def classify_custom(df: DataFrame, model: CustomModel, text_col: str = "log") -> DataFrame:
    """Score ``text_col`` (null as '') with the caller's model, batch by batch in Arrow."""
    udf = predict_batch_udf(model.make_predict_fn, return_type=T.ArrayType(T.DoubleType()),
                            batch_size=model.batch_size)
    classes = F.array(*[F.lit(c) for c in model.classes])
    scored = df.withColumn("probabilities", udf(F.coalesce(F.col(text_col), F.lit(""))))
    index = F.array_position(F.col("probabilities"), F.array_max("probabilities")).cast("int")
    return (scored.withColumn("prediction", F.element_at(classes, index))
            .withColumn("confidence", F.array_max("probabilities")))


def term_model(terms: dict[str, list[str]], batch_size: int = DEFAULT_BATCH_SIZE) -> CustomModel:
    """A ``CustomModel`` that gives each class the more probability, the more of its terms a text holds."""
    def make_predict_fn() -> PredictFn:
        def predict(texts: np.ndarray) -> np.ndarray:
            lower = pa.array([text.lower() for text in texts], pa.large_string())  # unlike NumPy's texts, not all as long as the longest
            hits = np.zeros((len(lower), len(terms)))
            for column, of in enumerate(terms.values()):
                for term in of:
                    hits[:, column] += pc.match_substring(lower, term.lower()).to_numpy(zero_copy_only=False)
            return np.exp(hits) / np.exp(hits).sum(axis=1, keepdims=True)

        return predict

    return CustomModel(make_predict_fn, list(terms), batch_size)


def onnx_model(model_path: str, classes: list[str], input_name: str | None = None,
               output_index: int = -1, batch_size: int = DEFAULT_BATCH_SIZE) -> CustomModel:
    """A ``CustomModel`` around an ONNX file that takes a batch of strings and returns probabilities.

    ``model_path`` must be readable from every worker (shared storage). The session opens
    once per worker.
    """

    def make_predict_fn() -> PredictFn:
        import onnxruntime

        session = onnxruntime.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        name = input_name or session.get_inputs()[0].name

        def predict(texts: np.ndarray) -> np.ndarray:
            out = session.run(None, {name: texts.astype(object).reshape(-1, 1)})[output_index]
            return np.asarray(out, dtype=np.float64)

        return predict

    return CustomModel(make_predict_fn, list(classes), batch_size)
