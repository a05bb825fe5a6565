"""Reader label queries and the learned metal artifact detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import labels as lab
from ..operators import volumes as vol
from ..session import checkpoint_root, fresh_work_dir
from ..sources.files import replace_folder
from .tables import PATIENTS, SCAN_LABELS, read_table
from .volumes import decoded


def label_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority reader label per patient's volume."""
    return lab.label_consensus(read_table(spark, tables_dir, SCAN_LABELS))


def reader_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each reader's labels agree with the consensus."""
    return lab.reader_agreement(read_table(spark, tables_dir, SCAN_LABELS))


def train_and_score(spark: SparkSession, tables_dir: str,
                    model_dir: str | None = None):
    """Train on the labelled volumes outside the held-out fifth of patients,
    save the model, and return (scores, held-out accuracy, model path)."""
    checkpoint_root(spark)
    # One row per volume, written once: training and scoring both read it,
    # and the volumes are decoded a single time.
    features = vol.volume_features(decoded(spark, tables_dir)).checkpoint(
        eager=True)
    model, labelled = lab.train_artifact_model(
        features, label_consensus(spark, tables_dir))
    path = model_dir or fresh_work_dir(spark, "artifact-model")
    model.write().save(path)
    # The held-out accuracy is kept beside the model as a one-line report.
    replace_folder(lab.holdout_accuracy(model, labelled),
                   f"{path.rstrip('/')}-metrics", "json")
    accuracy = spark.read.schema("volumes bigint, accuracy double").json(
        f"{path.rstrip('/')}-metrics")
    return lab.score_volumes(model, features), accuracy, path


def metal_artifact_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metal artifact probability and prediction for every decoded volume."""
    scores, accuracy, _ = train_and_score(spark, tables_dir)
    row = accuracy.first()
    print(f"metal artifact model: held-out accuracy {row['accuracy']} "
          f"on {row['volumes']} volumes")
    return scores


def artifact_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the metal artifact model per reader and per site."""
    checkpoint_root(spark)
    labels = read_table(spark, tables_dir, SCAN_LABELS)
    features = vol.volume_features(decoded(spark, tables_dir)).checkpoint(eager=True)
    judged = lab.judge_by_others(features, lab.label_consensus(labels))
    return lab.accuracy_by_group(labels, judged, read_table(spark, tables_dir, PATIENTS))


# Reference SQL (DuckDB dialect) stating what the query above returns.

LABEL_CONSENSUS_SQL = """
WITH r AS (SELECT DISTINCT * FROM scan_labels WHERE label_name = 'metal_artifact')
SELECT patient_id, count(*) AS readings, count(*) FILTER (WHERE label = 1) AS positives,
       CASE WHEN 2 * count(*) FILTER (WHERE label = 1) > count(*) THEN 1
            WHEN 2 * count(*) FILTER (WHERE label = 1) < count(*) THEN 0 END AS consensus
FROM r GROUP BY patient_id
"""

READER_AGREEMENT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM scan_labels WHERE label_name = 'metal_artifact'),
c AS ({LABEL_CONSENSUS_SQL}),
j AS (SELECT r.reader, r.label, c.consensus FROM r JOIN c USING (patient_id))
SELECT reader, count(*) AS readings,
       count(*) FILTER (WHERE label = consensus) AS agreements,
       count(*) FILTER (WHERE label <> consensus) AS disagreements,
       count(*) FILTER (WHERE consensus IS NULL) AS ties,
       CASE WHEN count(*) FILTER (WHERE consensus IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE label = consensus)
                 / count(*) FILTER (WHERE consensus IS NOT NULL) END AS agreement_rate
FROM j GROUP BY reader
"""
