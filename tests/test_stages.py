"""Test the library's transformers and RMSPE evaluator with MLlib pipelines and model tuning."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from tabscore.features.components import PrincipalComponents
from tabscore.features.encode import FrequencyEncoder, OneHotEncoder
from tabscore.features.impute import MedianImputer
from tabscore.features.scale import Standardizer
from tabscore.models.network_regressor import NetworkRegressor
from tabscore.models.stages import RmspeEvaluator, SharedPrefixPipeline, Stage
from tabscore.models.validation import shuffled_fold
from tabscore.sources.model_files import resolve_library_class
from tests.comparison import assert_rows


def test_cross_validation_selects_lowest_rmspe(spark):
    df = spark.range(101).selectExpr(
        "id", "nullif(double(id), 50) as x", "1000D + 10 * id as label"
    )
    regression = LinearRegression()
    preprocessing = [
        Stage(MedianImputer.fit, ["x"]),
        Stage(Standardizer.fit, columns=["x"]),
    ]
    cv = CrossValidator(
        estimator=Pipeline(
            stages=[
                *preprocessing,
                VectorAssembler(inputCols=["x"], outputCol="features"),
                regression,
            ]
        ),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(regression.regParam, [500.0, 0.0])
        .build(),
        evaluator=RmspeEvaluator(),
        numFolds=2,
        foldCol="fold",
    )
    cv_model = cv.fit(df.withColumn("fold", shuffled_fold("id", 2) - 1))
    assert cv_model.bestModel.stages[0].fitted.medians == {"x": 50}
    assert RmspeEvaluator().evaluate(cv_model.transform(df)) == pytest.approx(
        0, abs=1e-9
    )


@pytest.mark.parametrize(
    ("last", "expected"), [(220, 10), (None, math.inf), (math.nan, math.inf)]
)
def test_loaded_evaluator_skips_zero_labels_but_not_missing_predictions(
    table, output_dir, last, expected
):
    RmspeEvaluator("y", "p").save(output_dir)
    df = table("y double, p double", [(100, 90), (0, 5), (200, last)])
    assert RmspeEvaluator.load(output_dir).evaluate(df) == pytest.approx(expected)


@pytest.fixture(scope="module")
def mixed(spark):
    columns = [
        "nullif(id % 7 / 3, 1) as x",
        "sqrt(id) as y",
        "nullif(string(id % 4), '0') as kind",
    ]
    return spark.range(0, 200, numPartitions=2).selectExpr(
        "id", *columns, "10D + id % 4 + sqrt(id) as label"
    )


def test_pipeline_model_saves_and_loads_custom_and_mllib_stages(mixed, output_dir):
    stages = [
        Stage(MedianImputer.fit, ["x"]),
        Stage(Standardizer.fit, ["x", "y"]),
        Stage(FrequencyEncoder.fit, ["kind"]),
        Stage(OneHotEncoder.fit, ["kind"], first_slot=2),
        VectorAssembler(inputCols=["x", "kind_freq"], outputCol="features"),
        NetworkRegressor(numberCols=["x", "y"], slotCols=["kind_slot"], maxIter=3),
    ]
    model = Pipeline(stages=stages).fit(mixed.filter("kind is distinct from '3'"))
    model.save(output_dir)
    loaded = PipelineModel.load(output_dir)
    assert [stage.uid for stage in loaded.stages] == [
        stage.uid for stage in model.stages
    ]
    assert_rows(loaded.transform(mixed), model.transform(mixed).collect(), tolerance=0)


def test_shared_prefix_pipeline_matches_independent_fits(mixed, output_dir):
    NetworkRegressor(numberCols=["x", "y"], hiddenLayers=[4], maxIter=3).save(
        output_dir
    )
    network = NetworkRegressor.load(output_dir)
    fit_calls = []
    stages = [
        Stage(lambda df: fit_calls.append(df) or Standardizer.fit(df, ["y"])),
        network,
    ]
    param_maps = [
        {},
        {network.hiddenLayers: [3, 2], network.l2: 0.5},
        {network.numberCols: ["y"]},
    ]
    models = SharedPrefixPipeline(stages=stages).fit(mixed, param_maps)
    assert len(fit_calls) == 1
    assert [model.stages[1].fitted.network.sizes for model in models] == [
        (2, 4, 1),
        (2, 3, 2, 1),
        (1, 4, 1),
    ]
    for model, param_map in zip(models, param_maps):
        expected = Pipeline(stages=stages).fit(mixed, param_map)
        assert model.stages[1].fitted.network.weights == pytest.approx(
            expected.stages[1].fitted.network.weights
        )


@pytest.mark.parametrize(
    "name",
    [
        "os.system",
        "tabscore.cli.main",
        "tabscore.__main__.main",
        "pstats.FunctionProfile",
    ],
)
def test_resolve_library_class_accepts_only_fitted_classes(name):
    assert (
        resolve_library_class("tabscore.features.components.PrincipalComponents")
        is PrincipalComponents
    )
    with pytest.raises(ValueError, match="fitted classes"):
        resolve_library_class(name)
