"""The price models as stages of ``pyspark.ml`` pipelines, saved together with the preparation of their data.

``SnapshotRecords`` parses the text lines of the yearly files, ``PresetFeatures`` encodes the neural preset's columns,
``LeastSquares`` and ``NetworkRegression`` fit a vector column. They mix with the stages and evaluators of
Spark itself: the linear preset needs nothing but a ``VectorAssembler``. Rows without a label or with a feature
missing are left out when fitting, and get a null prediction.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasSeed, HasStepSize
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
from pyspark.sql import functions as F

from tabreg.functions.encoding import impute_and_rebase
from tabreg.functions.values import all_present
from tabreg.operators import linear, mlp
from tabreg.operators.features import Vocabulary, fit_vocabulary, neural_features
from tabreg.schema import AC_COLUMN, COUNTY_COLUMN, LABEL, LINEAR_FEATURES, NEURAL_CONTINUOUS
from tabreg.sources.snapshot_text import typed_records


class SnapshotRecords(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps the well-formed records among text lines and adds their key, year and numeric columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        added = typed_records(dataset.limit(0), keep=()).columns
        return typed_records(dataset, keep=[c for c in dataset.columns if c not in added])


class PresetFeatures(Estimator, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the counties that the neural preset's features have indicators for, from labelled complete rows."""

    def __init__(self, *, featuresCol: str = "features"):
        super().__init__()
        self._set(featuresCol=featuresCol)

    def _fit(self, dataset: DataFrame) -> PresetFeaturesModel:
        complete = dataset.where(all_present(dataset, [COUNTY_COLUMN, *NEURAL_CONTINUOUS, LABEL]))
        counties = [float(v) for v in fit_vocabulary(complete, COUNTY_COLUMN).values]
        return self._copyValues(PresetFeaturesModel(counties=counties))


class PresetFeaturesModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the neural preset's feature vector; it is null where a feature is missing."""

    counties = Param(Params._dummy(), "counties", "counties with an indicator, ascending", TypeConverters.toListFloat)

    def __init__(self, *, counties: list[float] | None = None):
        super().__init__()
        self._set(counties=counties or [])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vocabulary = Vocabulary(COUNTY_COLUMN, tuple(self.getOrDefault(self.counties)))
        values = neural_features(vocabulary, strict=False, code=impute_and_rebase(F.col(AC_COLUMN)))
        present = F.transform(values, lambda x: F.coalesce(x, F.lit(0.0)))
        complete = all_present(dataset, [COUNTY_COLUMN, *NEURAL_CONTINUOUS])
        return dataset.withColumn(self.getFeaturesCol(), F.when(complete, array_to_vector(present)))


class _Regression(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Columns that both regressions and their models name."""

    def _arrays(self, dataset: DataFrame) -> DataFrame:
        """``features, label`` of the rows that can be learned from, as array and double."""
        rows = dataset.select(_values(self.getFeaturesCol()).alias("features"), F.col(self.getLabelCol()).cast("double").alias("label"))
        return rows.where(F.col("features").isNotNull() & F.col("label").isNotNull() & ~F.isnan("label"))

    def _predicted(self, dataset: DataFrame, model, width: int) -> DataFrame:
        values = _values(self.getFeaturesCol())
        predicted = model.predict(F.coalesce(values, F.array_repeat(F.lit(0.0), width)))
        return dataset.withColumn(self.getPredictionCol(), F.when(values.isNotNull(), predicted))


def _values(vector: str) -> Column:
    """A vector column as an array, null if the vector or an entry is missing."""
    values = F.when(F.col(vector).isNotNull(), vector_to_array(F.col(vector)))
    return F.when(~F.exists(values, F.isnan), values)


class LeastSquares(Estimator, _Regression, DefaultParamsReadable, DefaultParamsWritable):
    """Least squares without an intercept, of least norm if several weights fit equally well."""

    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", predictionCol: str = "prediction"):
        super().__init__()
        self._set(featuresCol=featuresCol, labelCol=labelCol, predictionCol=predictionCol)

    def _fit(self, dataset: DataFrame) -> LeastSquaresModel:
        rows = self._arrays(dataset)
        first = rows.select(F.size("features")).first()
        fitted = linear.fit_least_squares(rows, [str(k) for k in range(first[0] if first else 0)])
        return self._copyValues(LeastSquaresModel(weights=list(fitted.weights)))


class LeastSquaresModel(Model, _Regression, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``w·x``; null for every row if there was nothing to learn from."""

    weights = Param(Params._dummy(), "weights", "one weight per feature", TypeConverters.toListFloat)

    def __init__(self, *, weights: list[float] | None = None):
        super().__init__()
        self._set(weights=weights or [])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.getOrDefault(self.weights)
        if not weights:
            return dataset.withColumn(self.getPredictionCol(), F.lit(None).cast("double"))
        return self._predicted(dataset, linear.LinearModel(tuple(map(str, range(len(weights)))), tuple(weights)), len(weights))


class NetworkRegression(Estimator, _Regression, HasMaxIter, HasStepSize, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """The ReLU network, trained with Adam for ``maxIter`` epochs at the rate ``stepSize``."""

    layers = Param(Params._dummy(), "layers", "sizes of the hidden layers", TypeConverters.toListInt)
    batchSize = Param(Params._dummy(), "batchSize", "rows of a mini-batch", TypeConverters.toInt)

    def __init__(
        self, *, featuresCol: str = "features", labelCol: str = "label", predictionCol: str = "prediction",
        layers: list[int] | None = None, maxIter: int = mlp.EPOCHS, stepSize: float = mlp.LEARNING_RATE,
        batchSize: int = mlp.BATCH_SIZE, seed: int = 16,
    ):
        super().__init__()
        self._set(
            featuresCol=featuresCol, labelCol=labelCol, predictionCol=predictionCol, layers=layers or list(mlp.HIDDEN),
            maxIter=maxIter, stepSize=stepSize, batchSize=batchSize, seed=seed,
        )

    def _fit(self, dataset: DataFrame) -> NetworkRegressionModel:
        rows = self._arrays(dataset).withColumn("row", F.xxhash64("features", "label"))
        first = rows.select(F.size("features")).first()
        network = None
        if first:
            config = mlp.MLPConfig(
                tuple(self.getOrDefault(self.layers)), self.getStepSize(), self.getOrDefault(self.batchSize), self.getMaxIter(), self.getSeed()
            )
            network = mlp.fit_mlp(rows, first[0], config, key="row").model
        return self._copyValues(NetworkRegressionModel(network))


class NetworkRegressionModel(Model, _Regression, MLWritable, MLReadable):
    """Adds the network's prediction; null for every row if there was nothing to learn from."""

    def __init__(self, network: mlp.MLPModel | None = None):
        super().__init__()
        self.network = network

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.network is None:
            return dataset.withColumn(self.getPredictionCol(), F.lit(None).cast("double"))
        return self._predicted(dataset, self.network, self.network.sizes[0][0])

    def write(self) -> MLWriter:
        return _NetworkWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _NetworkReader()


class _NetworkWriter(MLWriter):
    """Writes the model's settings, and its layers next to them."""

    def __init__(self, model: NetworkRegressionModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        trained = self.model.network is not None
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={"trained": trained})
        if trained:
            self.model.network.save(self.sparkSession, f"{path}/network")


class _NetworkReader(MLReader):
    def load(self, path: str) -> NetworkRegressionModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = NetworkRegressionModel(mlp.MLPModel.load(self.sparkSession, f"{path}/network") if metadata["trained"] else None)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def linear_price_pipeline(prediction: str = "linear_predict") -> Pipeline:
    """From lines of the yearly files to the linear preset's price."""
    features = VectorAssembler(inputCols=LINEAR_FEATURES, outputCol="linear_features", handleInvalid="keep")
    return Pipeline(stages=[SnapshotRecords(), features, LeastSquares(featuresCol="linear_features", labelCol=LABEL, predictionCol=prediction)])


def neural_price_pipeline(prediction: str = "neural_predict", **settings) -> Pipeline:
    """From lines of the yearly files to the network's price; ``settings`` are those of ``NetworkRegression``."""
    network = NetworkRegression(featuresCol="neural_features", labelCol=LABEL, predictionCol=prediction, **settings)
    return Pipeline(stages=[SnapshotRecords(), PresetFeatures(featuresCol="neural_features"), network])
