"""The metal artifact model: held-out accuracy, score ranges and a saved
model that scores the same after loading."""

import pytest

from molarflow.operators import labels as lab
from molarflow.operators import volumes as vol
from molarflow.plans import models
from molarflow.plans.volumes import decoded

from .conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_held_out_accuracy_and_saved_model(spark, scratch, folder):
    from pyspark.ml import PipelineModel
    tables = data_dir(folder)
    scores, accuracy, path = models.train_and_score(spark, tables,
                                                    f"{scratch}/model")
    acc = accuracy.first()
    assert acc["volumes"] > 0 and acc["accuracy"] >= 0.9
    rows = scores.collect()
    assert len(rows) == decoded(spark, tables).where("k = 0").count()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.predicted == int(r.probability >= 0.5) for r in rows)
    loaded = PipelineModel.load(path)
    features = vol.volume_features(decoded(spark, tables))
    again = {r.file_path: r.probability for r in
             lab.score_volumes(loaded, features).collect()}
    assert all(again[r.file_path] == pytest.approx(r.probability) for r in rows)


def test_holdout_is_a_fifth_of_patients(spark):
    from pyspark.sql import functions as F
    ids = spark.range(5000).select(F.format_string("%07d", "id").alias("p"))
    share = ids.agg(F.avg(lab.holdout_fold(F.col("p")).cast("double"))).first()[0]
    assert 0.17 < share < 0.23
