"""MLlib estimator for the ReLU network, for use in pipelines and for tuning with ``CrossValidator``."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasTol,
    HasWeightCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tabscore.models.examples import FeatureLayout
from tabscore.models.relu_network import NetworkSettings, ReluNetwork, fit_networks
from tabscore.models.stages import FittedStage

# Maps each NetworkSettings field to its MLlib param name.
_PARAMS = {
    "hidden": "hiddenLayers",
    "l2": "l2",
    "rate": "learningRate",
    "batch_size": "batchSize",
    "most_epochs": "maxIter",
    "patience": "patience",
    "tolerance": "tol",
    "seed": "seed",
}


@dataclass(frozen=True)
class NetworkPrediction:
    """Adds a network's prediction as ``column``."""

    network: ReluNetwork
    column: str

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, self.network.prediction())


class _NetworkParams(
    HasLabelCol, HasPredictionCol, HasWeightCol, HasMaxIter, HasTol, HasSeed
):
    numberCols = Param(
        Params._dummy(), "numberCols", "numeric inputs", TypeConverters.toListString
    )
    slotCols = Param(
        Params._dummy(),
        "slotCols",
        "columns that each set one indicator",
        TypeConverters.toListString,
    )
    hiddenLayers = Param(
        Params._dummy(),
        "hiddenLayers",
        "units in each hidden layer",
        TypeConverters.toListInt,
    )
    l2 = Param(
        Params._dummy(), "l2", "strength of the L2 penalty", TypeConverters.toFloat
    )
    learningRate = Param(
        Params._dummy(), "learningRate", "Adam's learning rate", TypeConverters.toFloat
    )
    batchSize = Param(
        Params._dummy(), "batchSize", "examples per step", TypeConverters.toInt
    )
    patience = Param(
        Params._dummy(),
        "patience",
        "epochs without a gain before stopping",
        TypeConverters.toInt,
    )


class NetworkRegressor(
    Estimator, _NetworkParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that wraps ``fit_networks``, which also standardises the numeric features on the training data.

    Slot indices start after the numeric features, matching a ``OneHotEncoder`` fitted on the same data.
    ``weightCol`` holds the number of original rows that each aggregated row represents.
    """

    def __init__(self, **kwargs: Any):
        super().__init__()
        defaults = {
            param.name: value
            for param, value in self.param_map(NetworkSettings()).items()
        }
        self._setDefault(numberCols=[], slotCols=[], **defaults)
        self._set(**kwargs)

    def param_map(self, settings: NetworkSettings) -> dict[Param, Any]:
        """Convert ``settings`` to a param map for hyperparameter tuning."""
        return {
            self.getParam(_PARAMS[name]): value
            for name, value in settings._asdict().items()
        }

    def settings(self) -> NetworkSettings:
        values = {name: self.getOrDefault(param) for name, param in _PARAMS.items()}
        return NetworkSettings(**values | {"hidden": tuple(values["hidden"])})

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, FittedStage]]:
        """Fit one model per param map. Candidates that read the same columns share passes over the data."""
        groups: dict[tuple, dict[int, NetworkRegressor]] = {}
        for index, candidate in enumerate(map(self.copy, paramMaps)):
            groups.setdefault(candidate._columns(), {})[index] = candidate
        return iter(
            [
                fitted
                for columns, group in groups.items()
                for fitted in _fit_candidate_group(dataset, group, *columns)
            ]
        )

    def _fit(self, dataset: DataFrame) -> FittedStage:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def _columns(self) -> tuple:
        input_cols = [
            tuple(self.getOrDefault(param))
            for param in (self.numberCols, self.slotCols)
        ]
        return (
            *input_cols,
            self.getLabelCol(),
            self.getWeightCol() if self.isSet(self.weightCol) else None,
        )


def _fit_candidate_group(
    df: DataFrame,
    group: dict[int, NetworkRegressor],
    numeric_cols: Sequence[str],
    slot_cols: Sequence[str],
    label: str,
    weight: str | None,
) -> Iterator[tuple[int, FittedStage]]:
    max_slots = df.groupBy().max(*slot_cols).first() if slot_cols else []
    layout = FeatureLayout(
        numeric_cols,
        slot_cols,
        max([len(numeric_cols), *(slot + 1 for slot in max_slots if slot is not None)]),
    )
    candidates = {
        index: (label, candidate.settings()) for index, candidate in group.items()
    }
    if not (
        networks := fit_networks(df, layout, {label: df[label]}, candidates, weight)
    ):
        raise ValueError("there are no rows to fit on")
    for index, candidate in group.items():
        yield index, FittedStage(
            NetworkPrediction(networks[index], candidate.getPredictionCol())
        )
