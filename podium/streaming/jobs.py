"""Streaming jobs that update tables incrementally. Each can be restarted on the same `store`.

Results may arrive years late and must still be processed, so none of these streams has a watermark.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from podium.functions.racing import target
from podium.models.saved import Scorer
from podium.operators import conditions
from podium.operators.cleaning import clean_lines
from podium.operators.metrics import compute_confusion_metrics
from podium.operators.ordering import top_n_per_group
from podium.plans import incremental
from podium.schema import (
    BASE_FEATURES,
    DELIVERED_FILE_SCHEMA,
    FEED_SCHEMA,
    MODEL_READY_COLUMNS,
    PREDICTION_SCHEMA,
    RUNNER_KEY,
)
from podium.session import broadcast_if_small, run_concurrently, materialize, stage
from podium.sources import result_files
from podium.sources.batches import KeyedTable, append_batch_if_absent, read_batches
from podium.sources.tables import Source, open_input, require_no_overlap
from podium.streaming.landing import TriggerConfig

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_result_files(
    spark: SparkSession,
    landing: str,
    store: str,
    *,
    packed: bool = False,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest CP932 result files, deduplicating by content so each is cleaned exactly once.

    With `packed`, the landing folder receives Parquet tables of files instead of raw files.
    Otherwise Spark skips empty files and treats files whose names start with an underscore or a
    dot as still being written; neither is reported as rejected. Appends to `records`,
    `refused_files` and `fingerprints`.
    """
    require_no_overlap(spark, store, landing)
    trigger = TriggerConfig(files_per_batch, interval)
    if packed:
        files = trigger.read(spark, landing, DELIVERED_FILE_SCHEMA)
    else:
        files = trigger.read(spark, landing, _BINARY_FILE_SCHEMA, "binaryFile")
        files = files.withColumnRenamed("path", "file_name")

    fingerprints = KeyedTable(spark, f"{store}/fingerprints", ["sha256"])

    def ingest_batch(batch_df: DataFrame, batch_number: int) -> None:
        scanned = result_files.scan_files(
            _deduplicate_new_files(batch_df, fingerprints)
        )
        records = result_files.feed_records(scanned.select("sha256", "records"))
        cleaned = clean_lines(records, ["sha256", "record_number"])
        invalid_files = scanned.dropna(subset="fault")
        rejected = invalid_files.select(
            "file_name", "sha256", col("fault").alias("status")
        )
        run_concurrently(
            spark,
            [
                lambda: append_batch_if_absent(
                    cleaned, f"{store}/records", batch_number
                ),
                lambda: append_batch_if_absent(
                    rejected, f"{store}/refused_files", batch_number
                ),
            ],
        )
        # Upsert last, so a batch retried after a partial failure does not skip its own files.
        fingerprints.upsert(scanned.select("sha256"), batch_number)

    trigger.run(
        files.select("file_name", "content"),
        f"{store}/_progress/result_files",
        ingest_batch,
    )
    return read_batches(spark, f"{store}/records")


def stream_model_ready(
    spark: SparkSession,
    landing: str,
    store: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the model-ready table as feed lines arrive, handling late and duplicate lines.

    Maintains the same tables as `refresh_model_ready`, so a stream can take over from a batch load.
    """
    require_no_overlap(spark, store, landing)
    trigger = TriggerConfig(files_per_batch, interval)
    trigger.run(
        trigger.read(spark, landing, FEED_SCHEMA),
        f"{store}/_progress/model_ready",
        lambda lines, _: incremental.refresh_model_ready(spark, lines, store),
    )
    return (
        incremental.model_ready_table(spark, store).read().select(*MODEL_READY_COLUMNS)
    )


def stream_history_state(
    spark: SparkSession,
    landing: str,
    store: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the history state of each horse and jockey as feed lines arrive.

    Maintains `deliveries`, `ledger`, `jockey_slots` and `history_state`.
    """
    require_no_overlap(spark, store, landing)
    ledger = incremental.Ledger(spark, store)
    trigger = TriggerConfig(files_per_batch, interval)

    def update_state(lines: DataFrame, _: int) -> None:
        ledger.record(lines)
        incremental.update_history_state(ledger)

    trigger.run(
        trigger.read(spark, landing, FEED_SCHEMA),
        f"{store}/_progress/history_state",
        update_state,
    )
    return incremental.history_state_table(spark, store).read()


def stream_scores(
    spark: SparkSession,
    landing: str,
    cards: Source,
    models: Source,
    store: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming model-ready rows with the latest saved 20-feature model.

    Appends scores to `predictions`, and rows without exactly one valid race card to `quarantine`.
    """
    require_no_overlap(spark, store, landing)
    all_cards = stage(
        conditions.deduplicate_cards(open_input(spark, cards, store)).sort("race_id")
    )
    trigger = TriggerConfig(files_per_batch, interval)
    scorer = Scorer.load(open_input(spark, models, store), newest_only=True)

    def score_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Race keys are date-prefixed, so filtering on the batch's key range prunes most cards.
        in_range = col("race_id").between(
            *batch_df.agg(F.min("race_id"), F.max("race_id")).first()
        )
        matches = materialize(
            conditions.join_deduplicated_cards(batch_df, all_cards.filter(in_range))
        )
        scores = scorer.score(conditions.select_matched_rows(matches)).select(
            *RUNNER_KEY, "race_date", "model_id", "top3_probability", "predicted_target"
        )
        run_concurrently(
            spark,
            [
                lambda: append_batch_if_absent(
                    scores, f"{store}/predictions", batch_number
                ),
                lambda: append_batch_if_absent(
                    conditions.select_unmatched_rows(matches),
                    f"{store}/quarantine",
                    batch_number,
                ),
            ],
        )

    trigger.run(
        trigger.read(spark, landing, BASE_FEATURES.table_schema),
        f"{store}/_progress/scores",
        score_batch,
    )
    return read_batches(spark, f"{store}/predictions")


def stream_daily_metrics(
    spark: SparkSession,
    landing: str,
    store: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the confusion counts and metrics for each race day as scored runners arrive.

    Maintains `daily_metrics`, into which each batch upserts only the days that it changed.
    """
    require_no_overlap(spark, store, landing)
    table = KeyedTable(spark, f"{store}/daily_metrics", ["race_date"])
    trigger = TriggerConfig(files_per_batch, interval)
    runners = (
        trigger.read(spark, landing, PREDICTION_SCHEMA)
        .select(*RUNNER_KEY, "race_date", target().alias("target"), "top3_probability")
        .dropDuplicates(RUNNER_KEY)
    )
    with _default_to_rocksdb(spark):
        trigger.run(
            compute_confusion_metrics(runners, ["race_date"]),
            f"{store}/_progress/daily_metrics",
            lambda daily_metrics, _: table.upsert(daily_metrics),
            output_mode="update",
        )
    return table.read()


def _deduplicate_new_files(batch_df: DataFrame, fingerprints: KeyedTable) -> DataFrame:
    """Add `sha256` and deduplicate files on it, dropping those ingested by earlier batches."""
    files = batch_df.withColumn("sha256", result_files.fingerprint())
    if fingerprints.last_batch:
        batch_hashes = broadcast_if_small(files.select("sha256").distinct())
        seen_hashes = fingerprints.stored().join(batch_hashes, "sha256", "left_semi")
        files = files.join(seen_hashes, "sha256", "left_anti")
    return top_n_per_group(files, ["sha256"], ["file_name"], 1, "copy").drop("copy")


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is configured, as deduplication state outgrows the heap."""
    configured_provider = spark.conf.get(_STATE_STORE_SETTING, None)
    spark.conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if not configured_provider:
            spark.conf.unset(_STATE_STORE_SETTING)
