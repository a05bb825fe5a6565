"""Reader labels and the learned metal artifact detector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METAL_ARTIFACT = "metal_artifact"
FEATURES = ("share_2000", "share_3000", "log_n3000", "max_k", "mean_k", "std_k")


def label_consensus(labels: DataFrame, label_name: str = METAL_ARTIFACT
                    ) -> DataFrame:
    """Per patient: readings, positives and the majority label (null on a
    tie).  Exact repeats of a reading count once."""
    rows = labels.where(F.col("label_name") == label_name).distinct()
    agg = rows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("label") == 1, 1)).alias("positives"))
    twice = F.col("positives") * 2
    consensus = (F.when(twice > F.col("readings"), F.lit(1))
                 .when(twice < F.col("readings"), F.lit(0)))
    return agg.withColumn("consensus", consensus.cast("int"))


def reader_agreement(labels: DataFrame, label_name: str = METAL_ARTIFACT
                     ) -> DataFrame:
    """Per reader: readings, how many agree or disagree with the patient's
    consensus, readings on tied patients, and the agreement rate over
    patients that have a consensus."""
    rows = labels.where(F.col("label_name") == label_name).distinct()
    cons = label_consensus(labels, label_name).select("patient_id", "consensus")
    joined = rows.join(cons, "patient_id")
    agree = F.col("label") == F.col("consensus")
    out = joined.groupBy("reader").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(agree, 1)).alias("agreements"),
        F.count(F.when(~agree, 1)).alias("disagreements"),
        F.count(F.when(F.col("consensus").isNull(), 1)).alias("ties"))
    decided = F.col("agreements") + F.col("disagreements")
    return out.withColumn("agreement_rate", F.when(
        decided > 0, F.col("agreements") / decided))


def holdout_fold(patient_id: F.Column, folds: int = 5) -> F.Column:
    """True for the held-out share (one fold in ``folds``) of patients,
    chosen by a hash of the patient id so that every run agrees."""
    return F.pmod(F.xxhash64(patient_id), F.lit(folds)) == 0


def artifact_pipeline():
    """Scaled volume features into a logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features",
                        handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label",
                           maxIter=100, regParam=0.01),
    ])


def train_artifact_model(features: DataFrame, consensus: DataFrame,
                         folds: int = 5):
    """Fit a logistic regression on labelled volumes outside the held-out
    fold.  Returns (model, labelled rows with a ``holdout`` flag)."""
    labelled = (features.join(
        consensus.where(F.col("consensus").isNotNull())
        .select("patient_id", F.col("consensus").cast("double").alias("label")),
        "patient_id")
        .withColumn("holdout", holdout_fold(F.col("patient_id"), folds)))
    # One small row per labelled volume; cached because fitting passes over
    # it once per optimiser step.
    train = labelled.where(~F.col("holdout")).cache()
    model = artifact_pipeline().fit(train)
    train.unpersist()
    return model, labelled


def score_volumes(model, features: DataFrame) -> DataFrame:
    """Probability of a metal artifact per volume and the 0/1 prediction."""
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(features)
    p = vector_to_array("probability")[1]
    return scored.select("file_path", "patient_id",
                         p.alias("probability"),
                         (p >= 0.5).cast("int").alias("predicted"))


def holdout_accuracy(model, labelled: DataFrame) -> DataFrame:
    """One row: held-out volumes and the share predicted correctly."""
    scored = score_volumes(model, labelled.where(F.col("holdout"))).join(
        labelled.select("file_path", "label"), "file_path")
    return scored.agg(
        F.count(F.lit(1)).alias("volumes"),
        F.avg((F.col("predicted") == F.col("label")).cast("double"))
        .alias("accuracy"))


def judge_by_others(features: DataFrame, consensus: DataFrame, folds: int = 5) -> DataFrame:
    """Predicted label of every volume, by a model that saw nothing of its patient.

    Patients are dealt to ``folds`` groups by a hash of their id, and each group is
    judged by a model learned from the others' volumes.  Where these have fewer
    than two different labels, the prediction is the one they have, or 0.
    """
    fold = F.pmod(F.xxhash64("patient_id"), F.lit(folds))
    labelled = features.join(consensus.where("consensus is not null").select(
        "patient_id", F.col("consensus").cast("double").alias("label")), "patient_id")
    judged = None
    for held_out in range(folds):
        train, own = labelled.where(fold != held_out), features.where(fold == held_out)
        seen = [r.label for r in train.select("label").distinct().collect()]
        if len(seen) > 1:
            part = score_volumes(artifact_pipeline().fit(train), own)
        else:
            part = own.withColumn("predicted", F.lit(int(seen[0]) if seen else 0))
        part = part.select("file_path", "patient_id", "predicted")
        judged = part if judged is None else judged.union(part)
    return judged


def accuracy_by_group(labels: DataFrame, judged: DataFrame, patients: DataFrame,
                      label_name: str = METAL_ARTIFACT) -> DataFrame:
    """How many readings the predictions agree with, per reader and per site.

    A reading counts once for each judged volume of its patient.  Patients without
    a site, or not on the roster, form one group without a name.
    """
    readings = labels.where(F.col("label_name") == label_name).distinct().join(judged, "patient_id")
    sites = patients.groupBy("patient_id").agg(F.max("site").alias("site"))
    groups = F.explode(F.array(
        F.struct(F.lit("reader").alias("dimension"), F.col("reader").alias("name")),
        F.struct(F.lit("site").alias("dimension"), F.col("site").alias("name")))).alias("g")
    right = F.count_if(F.col("predicted") == F.col("label"))
    return (readings.join(sites, "patient_id", "left").select("predicted", "label", groups)
            .groupBy("g.dimension", "g.name").agg(F.count("*").alias("readings"), right.alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("readings")))
