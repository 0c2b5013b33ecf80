"""Action-model jobs over ``column_labels`` (reviewed column descriptions)
and over the columns of uploaded files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import files as file_ops, ml
from ..session import new_output_path, output_root, written
from ..sources import ingest
from ..sources.tables import load, table_path
from .uploads import stored_files


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "column_labels")


def _train_and_save(spark: SparkSession, data_dir: str, preset: str):
    model = ml.train(_labels(spark, data_dir), preset)
    ml.save(model, new_output_path(spark, f"models/action_{preset}"))
    return model


def train_action_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-2 tree on missing ratio and type flags; saved with its labels."""
    model = _train_and_save(spark, data_dir, "tree")
    return ml.training_output(model, _labels(spark, data_dir))


def train_action_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree forest on six column features; saved with its labels."""
    model = _train_and_save(spark, data_dir, "forest")
    return ml.training_output(model, _labels(spark, data_dir))


def train_action_encoded_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-3 tree on missing ratio, type code and distinct ratio."""
    model = _train_and_save(spark, data_dir, "encoded_tree")
    return ml.training_output(model, _labels(spark, data_dir), with_index=True)


def compare_action_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each action model on five folds of the labelled columns."""
    return ml.cross_validate(_labels(spark, data_dir), {
        "train_action_tree": "tree", "train_action_forest": "forest", "train_action_encoded_tree": "encoded_tree"})


def _model_path(spark: SparkSession, data_dir: str) -> str:
    tag = hashlib.sha1(table_path(data_dir, "column_labels").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark).rstrip('/')}/models/recommender-{tag}"


def recommender(spark: SparkSession, data_dir: str):
    """The saved recommendation model for these labels, trained and saved
    first if there is none."""
    folder = _model_path(spark, data_dir)
    model = ml.published(spark, folder)
    if model is None:
        model = ml.train(_labels(spark, data_dir), "encoded_tree")
        ml.publish(spark, model, folder)
    return model


def recommend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted action for every unlabelled column description."""
    model = recommender(spark, data_dir)
    todo = ml.label_features(_labels(spark, data_dir)).where(F.col("action").isNull())
    return ml.predict(model, todo).select("label_id", "dataset", "column_name", "predicted")


def persist_action_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model with its label encoding, reload it, and score every
    column description with both."""
    labels = _labels(spark, data_dir)
    model = ml.train(labels, "encoded_tree")
    path = new_output_path(spark, "models/action_encoded_tree")
    ml.save(model, path)
    reloaded = ml.load(path)
    feats = ml.label_features(labels)
    before = ml.predict(model, feats).select("label_id", F.col("predicted").alias("before"))
    after = ml.predict(reloaded, feats).select("label_id", F.col("predicted").alias("after"))
    return before.join(after, "label_id")


def recommend_actions_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted action for every column of every accepted uploaded file;
    written as a table keyed by file and column."""
    model = recommender(spark, data_dir)
    files = stored_files(spark, data_dir)
    man = ingest.manifest(load(spark, data_dir, "uploads"), files)
    feats = file_ops.column_features(files, man)
    # A header-only file has no ratios; score it as having none missing or distinct.
    feats = feats.withColumns({"missing_ratio": F.coalesce("missing_ratio", F.lit(0.0)),
                               "unique_ratio": F.coalesce("unique_ratio", F.lit(0.0))})
    out = ml.predict(model, feats).select("file_id", "column_no", "column_name", "predicted")
    return written(out, new_output_path(spark, "recommendations/files"))
