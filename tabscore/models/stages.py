"""Adapters for using this library's transforms and metrics with MLlib's ``Pipeline`` and ``CrossValidator``."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tabscore.functions.metrics import rmspe
from tabscore.models.pooling import pooled_mse
from tabscore.sources.model_files import resolve_library_class, load_model, save_model


class FittedStage(Model, MLReadable, MLWritable):
    """An MLlib model that wraps a ``fitted`` transform.

    It can be saved and loaded with its lookup tables, either standalone or as part of a ``PipelineModel``.
    """

    def __init__(self, fitted: Any):
        super().__init__()
        self.fitted = fitted

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.transform(dataset)


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        model_class = type(self.stage.fitted)
        save_model(self.sparkSession, self.stage.fitted, f"{path}/data")
        extra_metadata = {"fitted": f"{model_class.__module__}.{model_class.__name__}"}
        DefaultParamsWriter.saveMetadata(
            self.stage, path, self.sparkSession, extra_metadata
        )


class _StageReader(MLReader):
    def load(self, path: str) -> FittedStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        fitted = load_model(
            self.sparkSession, resolve_library_class(metadata["fitted"]), f"{path}/data"
        )
        return FittedStage(fitted)._resetUid(metadata["uid"])


class Stage(Estimator):
    """An MLlib estimator that wraps a transform's fit function, e.g. ``Stage(MedianImputer.fit, ["price"])``.

    Cross-validation refits the transform within each fold, which prevents leakage from the validation rows.
    """

    def __init__(self, fit: Callable[..., Any], *args: Any, **kwargs: Any):
        super().__init__()
        self._learn = lambda df: fit(df, *args, **kwargs)

    def _fit(self, dataset: DataFrame) -> FittedStage:
        return FittedStage(self._learn(dataset))


class SharedPrefixPipeline(Pipeline):
    """A pipeline that fits its earlier stages only once when the param maps affect only the last stage."""

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, PipelineModel]]:
        *prefix_stages, last = self.getStages()
        if not isinstance(last, Estimator) or any(
            param.parent != last.uid for params in paramMaps for param in params
        ):
            return super().fitMultiple(dataset, paramMaps)
        prefix_model = Pipeline(stages=prefix_stages).fit(dataset)
        indexed_models = last.fitMultiple(prefix_model.transform(dataset), paramMaps)
        # Multiple threads consume this iterator, and a generator would not be thread-safe.
        return map(
            lambda pair: (pair[0], PipelineModel([*prefix_model.stages, pair[1]])),
            indexed_models,
        )


class _ErrorEvaluator(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    measure: Callable[[str, Column], Column]

    def __init__(self, label: str = "label", prediction: str = "prediction"):
        super().__init__()
        self._set(labelCol=label, predictionCol=prediction)

    def isLargerBetter(self) -> bool:
        return False

    def _evaluate(self, dataset: DataFrame) -> float:
        error = dataset.agg(
            self.measure(self.getLabelCol(), col(self.getPredictionCol()))
        ).first()[0]
        return math.inf if error is None or math.isnan(error) else error


class RmspeEvaluator(_ErrorEvaluator):
    """Evaluator for root mean squared percentage error. Returns infinity if any prediction is missing."""

    measure = staticmethod(lambda label, predicted: rmspe(col(label), predicted))


class PooledMseEvaluator(_ErrorEvaluator):
    """Evaluator for the mean squared error over the original rows aggregated by ``pool_rows``."""

    measure = staticmethod(pooled_mse)
