"""Predefined queries over a data directory that stores each table as `{name}.parquet`.

Every query takes a session and that directory and returns a DataFrame. Queries that run a job write
its outputs to a new scratch location in the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from podium.operators.conditions import join_cards, select_matched_rows
from podium.session import repartition_if_small, stage


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, name))


def read_result_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(table(spark, data_dir, "race_results"))


def card_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_cards(
        table(spark, data_dir, "runner_features"), table(spark, data_dir, "race_cards")
    )


def build_final_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 20-feature table and stage it so that later passes do not recompute it."""
    return stage(select_matched_rows(card_matches(spark, data_dir)))
