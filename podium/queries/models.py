"""Queries that train, apply and compare models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from podium.functions.racing import predicted_target, target
from podium.models import boosting, forests, neighbours, saved
from podium.models.design import Classifier, Design
from podium.operators import history, splits
from podium.operators.conditions import select_matched_rows
from podium.operators.metrics import compute_confusion_metrics
from podium.plans import chain, evaluation, training
from podium.queries import card_matches, build_final_features, table, table_location
from podium.schema import IDENTITY_COLUMNS, RUNNER_KEY
from podium.session import scratch_location, stage


def train_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the official 20-feature model and return its coefficients and split metadata."""
    return training.train_final_model(
        spark, build_final_features(spark, data_dir), scratch_location(spark, "model")
    )


def score_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the official model, then score the held-out runners."""
    df, model_path = _rows_and_saved_model(spark, data_dir)
    return training.score_final_model(
        spark, df, model_path, _results_location(spark)
    ).select(
        *IDENTITY_COLUMNS,
        "finish_position",
        "target",
        "predicted_target",
        "baseline_predicted_target",
        "top3_probability",
    )


def evaluate_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved official model against the majority baseline on the test set."""
    df, model_path = _rows_and_saved_model(spark, data_dir)
    return training.evaluate_final_model(
        spark, df, model_path, _results_location(spark)
    )


def train_and_score_base_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 16-feature logistic model and score the test set."""
    return training.train_base_model(
        spark, _load_runner_features(spark, data_dir), _results_location(spark)
    )


def raw_results_to_ranked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the raw feed and return ranked predictions."""
    feed_path = table_location(data_dir, "race_results")
    return chain.feed_to_ranked_predictions(
        spark, feed_path, scratch_location(spark, "chain")
    )


def result_files_to_ranked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the delivered result files and return ranked predictions."""
    files_path = table_location(data_dir, "result_files")
    return chain.result_files_to_ranked_predictions(
        spark, files_path, scratch_location(spark, "chain")
    )


def saved_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which saved models still match the final features and the current data's split."""
    matched_df = select_matched_rows(card_matches(spark, data_dir))
    df = stage(matched_df.select("race_id", "race_date", "finish_position"))
    split = splits.describe_folds(
        df, [splits.fixed_split(splits.race_days(df))]
    ).first()
    return saved.compare_with_split(table(spark, data_dir, "saved_models"), split)


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every runner with each saved 20-feature model, without retraining."""
    scorer = saved.Scorer.load(table(spark, data_dir, "saved_models"))
    scored_df = scorer.score(select_matched_rows(card_matches(spark, data_dir)))
    return scored_df.select(
        "model_id", *RUNNER_KEY, "top3_probability", "predicted_target"
    )


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for a baseline that always predicts the majority training class."""
    df = _load_runner_features(spark, data_dir).withColumn("target", target())
    is_train = splits.fixed_split(splits.race_days(df)).trains_on()
    train_rows, train_positives = (
        df.filter(is_train).agg(count("*"), F.sum("target")).first()
    )
    majority_label = lit(splits.majority_class(train_rows, train_positives))
    test_df = df.filter(~is_train).withColumn("top3_probability", majority_label)
    return compute_confusion_metrics(test_df, []).select(
        majority_label.alias("majority_class"),
        lit(train_rows).cast("bigint").alias("train_rows"),
        "*",
    )


def gradient_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with gradient-boosted trees."""
    return _test_scores(spark, data_dir, boosting.gradient_boosting)


def adaboost_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with AdaBoost."""
    return _test_scores(spark, data_dir, boosting.adaboost)


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a random forest."""
    return _test_scores(spark, data_dir, forests.random_forest)


def extra_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with extremely randomised trees."""
    return _test_scores(spark, data_dir, forests.extra_trees)


def knn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test runner by a vote of its five nearest neighbours in the training set."""
    return _test_scores(spark, data_dir, neighbours.nearest_neighbour_vote)


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and test sets with an unpruned decision tree to show its overfitting."""
    scores_df = _base_design(spark, data_dir).score(
        forests.decision_tree, training_rows_too=True
    )
    return scores_df.select(
        *RUNNER_KEY,
        splits.split_label(col("is_train")).alias("split"),
        "target",
        "top3_probability",
        predicted_target().alias("predicted_target"),
    )


def approx_nearest_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test runner's five approximate nearest training neighbours and their vote."""
    design = _base_design(spark, data_dir)
    return neighbours.list_neighbours(
        design.rows, design.trials[0], neighbours.APPROXIMATE_RECALL
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate seven classifiers and the majority baseline on the fixed split."""
    return evaluation.compare_models(
        spark, _load_runner_features(spark, data_dir), _results_location(spark)
    )


def time_series_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three models on five expanding-window folds over all race days."""
    return evaluation.cross_validate(
        spark, _load_runner_features(spark, data_dir), _results_location(spark)
    )


def cv_inside_training_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three models on five expanding-window folds that exclude the test period."""
    df = _load_runner_features(spark, data_dir)
    return evaluation.cross_validate_training_period(
        spark, df, _results_location(spark)
    )


def history_counts_experiment_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three models with and without history counts and flags on the fixed split."""
    df = stage(history.with_history_counts(_load_runner_features(spark, data_dir)))
    return evaluation.experiment_on_fixed_split(
        spark, "history_counts", df, _results_location(spark)
    )


def history_counts_experiment_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three models with and without history counts and flags on five folds."""
    df = stage(history.with_history_counts(_load_runner_features(spark, data_dir)))
    return evaluation.experiment_across_folds(
        spark, "history_counts", df, _results_location(spark)
    )


def distance_band_experiment_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three models with and without the distance-band rate on the fixed split."""
    df = stage(history.with_distance_band_rate(_load_runner_features(spark, data_dir)))
    return evaluation.experiment_on_fixed_split(
        spark, "distance_band", df, _results_location(spark)
    )


def distance_band_experiment_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three models with and without the distance-band rate on five folds."""
    df = stage(history.with_distance_band_rate(_load_runner_features(spark, data_dir)))
    return evaluation.experiment_across_folds(
        spark, "distance_band", df, _results_location(spark)
    )


def race_conditions_experiment_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three models with and without the four race conditions on the fixed split."""
    df = build_final_features(spark, data_dir)
    return evaluation.experiment_on_fixed_split(
        spark, "race_conditions", df, _results_location(spark)
    )


def race_conditions_experiment_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three models with and without the four race conditions on five folds."""
    df = build_final_features(spark, data_dir)
    return evaluation.experiment_across_folds(
        spark, "race_conditions", df, _results_location(spark)
    )


def _load_runner_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "runner_features")


def _results_location(spark: SparkSession) -> str:
    return scratch_location(spark, "results")


def _rows_and_saved_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    df = build_final_features(spark, data_dir)
    model_path = scratch_location(spark, "model")
    training.train_final_model(spark, df, model_path)
    return df, model_path


def _base_design(spark: SparkSession, data_dir: str) -> Design:
    return training.fixed_split_design(_load_runner_features(spark, data_dir))


def _test_scores(
    spark: SparkSession, data_dir: str, classifier: Classifier
) -> DataFrame:
    scores_df = _base_design(spark, data_dir).score(classifier)
    prediction = predicted_target().alias("predicted_target")
    return scores_df.select(*RUNNER_KEY, "target", "top3_probability", prediction)
