"""The price models as pipeline stages: fitted, saved, loaded and applied to unprepared lines."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabreg.operators import linear
from tabreg.operators.estimators import LeastSquares, NetworkRegression, linear_price_pipeline, neural_price_pipeline
from tabreg.plans import file_jobs
from tabreg.plans.linear_jobs import complete_points
from tabreg.schema import COUNTY_COLUMN, LABEL, LINEAR_FEATURES, NEURAL_CONTINUOUS
from tabreg.sources.snapshot_text import typed_records
from tabreg.sources.tables import snapshot_lines


def test_saved_models_value_every_record(spark, sf001, scratch):
    rows = file_jobs.value_files_with_saved_models(spark, sf001, out_dir=scratch, maxIter=2)
    records = typed_records(snapshot_lines(spark, sf001)).where("snapshot_year = 2017")
    out = rows.join(records, ["file_name", "line_no"]).toPandas()
    assert len(out) == rows.count() == records.count() > 0
    for name, needed in (("linear", LINEAR_FEATURES), ("neural", [COUNTY_COLUMN, *NEURAL_CONTINUOUS])):
        complete = out[needed].notna().all(axis=1)
        assert (out[f"{name}_predict"].notna() == complete).all() and np.isfinite(out[f"{name}_predict"][complete]).all()

    points = complete_points(spark, sf001).where(F.col("file_name").contains("properties_2016"))
    weights = linear.fit_least_squares(points, LINEAR_FEATURES).weights
    complete = out[LINEAR_FEATURES].notna().all(axis=1)
    assert np.allclose(out["linear_predict"][complete], out[LINEAR_FEATURES][complete] @ np.array(weights), rtol=1e-9)


def test_loaded_pipelines_predict_as_before(spark, sf001, scratch):
    lines = snapshot_lines(spark, sf001)
    for name, pipeline in (("linear", linear_price_pipeline()), ("neural", neural_price_pipeline(maxIter=1, layers=[8, 4]))):
        fitted = pipeline.fit(lines)
        fitted.save(os.path.join(scratch, name))
        loaded = PipelineModel.load(os.path.join(scratch, name))
        before, after = (
            [r[0] for r in model.transform(lines).orderBy("file_name", "line_no").select(f"{name}_predict").collect()] for model in (fitted, loaded)
        )
        assert before == after and any(v is not None for v in before)
        # The unfitted pipeline can be saved too, with its settings.
        pipeline.save(os.path.join(scratch, f"{name}-unfitted"))
        again = Pipeline.load(os.path.join(scratch, f"{name}-unfitted")).getStages()[-1]
        assert again.extractParamMap() == pipeline.getStages()[-1].extractParamMap()


def test_stages_mix_with_those_of_spark(spark):
    rows = spark.createDataFrame([(float(i), float(i % 7), 3.0 * i - 2 * (i % 7)) for i in range(200)] + [(None, 1.0, 1.0), (1.0, 1.0, None)], "a double, b double, y double")
    assembled = VectorAssembler(inputCols=["a", "b"], outputCol="features", handleInvalid="keep")
    for model, most in ((LeastSquares(labelCol="y"), 1e-6), (NetworkRegression(labelCol="y", maxIter=60, stepSize=0.01, batchSize=20), 30.0)):
        scored = Pipeline(stages=[assembled, model]).fit(rows).transform(rows)
        assert scored.where("prediction IS NULL").count() == 1
        assert RegressionEvaluator(labelCol="y").evaluate(scored.dropna()) < most


def test_nothing_to_learn_from(spark, sf001, scratch):
    lines = snapshot_lines(spark, sf001)
    for name, pipeline in (("linear", linear_price_pipeline()), ("neural", neural_price_pipeline())):
        pipeline.fit(lines.limit(0)).save(os.path.join(scratch, name))
        valued = PipelineModel.load(os.path.join(scratch, name)).transform(lines)
        assert valued.where(F.col(f"{name}_predict").isNotNull()).count() == 0 < valued.where(F.col(LABEL).isNotNull()).count()
