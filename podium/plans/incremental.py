"""Jobs that update tables incrementally from new, late-arriving or duplicate result lines.

Incoming lines are first recorded in a ledger. Each derived table tracks the last ledger batch it
processed and resumes from there. Both steps are idempotent, so an interruption at any point
causes no data loss or duplication.

A batch rebuilds history only for the horses it contains. Jockey history is stored as counts per
slot: a batch adds its runs and subtracts its withdrawals, and later rows only need a new rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    least,
    lit,
    struct,
    when,
)

from podium.functions.racing import extract_race_number
from podium.operators import history, triage
from podium.operators.cleaning import CLEAN_COLUMNS, clean_lines, with_raw_fields
from podium.operators.history import JOCKEY_SLOT, RUN_HISTORY_COLUMNS, HISTORY_KEY
from podium.operators.ordering import newest_per_key
from podium.operators.sieves import (
    prefilter_by_keys,
    newest_in_place,
    split_duplicate_candidates,
)
from podium.operators.triage import ACCEPTED
from podium.schema import (
    BASE_FEATURES,
    FEED_FIELDS,
    MODEL_READY_COLUMNS,
    RUNNER_KEY,
    SLOT,
)
from podium.session import (
    broadcast_if_small,
    run_concurrently,
    repartition_if_small,
    stage,
)
from podium.sources.batches import KeyedTable
from podium.sources.tables import (
    Source,
    latest_version,
    open_input,
    read_folder,
    list_versions,
    write_table,
)

# Absolute tolerance within which numeric values are treated as unchanged.
TOLERANCE = 1e-12

# Sort columns that order a runner's lines from oldest to newest.
DELIVERY_ORDER = ["received_at", "source_row"]


@dataclass(frozen=True)
class Ledger:
    """Change log of distinct, cleaned and validated feed lines, with an entry per status change.

    A status only changes when a later line duplicates a runner key. If the runner was previously
    accepted, the new entry is marked `withdrawn`. Raw fields remain in the archived `delivery`.
    """

    spark: SparkSession
    store: str

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.store}/ledger", ["source_row"], by_date=True
        )

    @property
    def last_batch(self) -> int:
        return self.table.last_batch

    def record(self, feed: DataFrame) -> None:
        """Upsert new lines and any existing lines that become duplicates as a result."""
        archive_path = f"{self.store}/deliveries"
        raw_df = with_raw_fields(repartition_if_small(feed)).select(
            "source_row", "raw.*"
        )
        archived_df = write_table(raw_df, archive_path)
        metadata_columns = {
            "delivery": lit(latest_version(self.spark, archive_path)).cast("bigint"),
            "known_verdict": lit(None).cast("string"),
            "batch": lit(0).cast("bigint"),
        }
        lines = stage(clean_lines(archived_df)).withColumns(metadata_columns)
        if self.last_batch:
            existing = prefilter_by_keys(
                self.table.stored().filter(_race_date_filter(lines)), lines, RUNNER_KEY
            )
            lines = lines.union(
                existing.withColumnRenamed("verdict", "known_verdict")[lines.columns]
            )
        duplicate_candidates, _ = split_duplicate_candidates(lines, RUNNER_KEY)
        runners = triage.group_by_runner(duplicate_candidates)
        duplicate_keys = broadcast_if_small(stage(triage.duplicated_keys(runners)))
        entries = (
            triage.with_validation_status(
                newest_in_place(lines, ["source_row"], ["batch"]), duplicate_keys
            )
            .filter(~col("verdict").eqNullSafe(col("known_verdict")))
            .withColumn("withdrawn", col("known_verdict").eqNullSafe(ACCEPTED))
        )
        self.table.upsert(entries.drop("known_verdict"), about_rows=archived_df.count())

    def runs(
        self,
        horses: DataFrame | None = None,
        columns: Sequence[str] = tuple(CLEAN_COLUMNS),
    ) -> DataFrame:
        """Return the currently accepted runs, optionally prefiltered by the IDs in `horses`."""
        entries = self.table.stored().select(
            *columns, "source_row", "verdict", "withdrawn"
        )
        if horses is not None:
            entries = stage(prefilter_by_keys(entries, horses, ["horse_id"]))
        withdrawn_keys = broadcast_if_small(
            entries.filter("withdrawn").select("source_row")
        )
        accepted_df = entries.filter(col("verdict") == ACCEPTED)
        return accepted_df.join(withdrawn_keys, "source_row", "left_anti").select(
            *columns
        )

    def changed_runs(self, after: int) -> DataFrame:
        """Return the runs accepted or withdrawn in batches later than `after`."""
        return self.table.changes(after).filter(
            (col("verdict") == ACCEPTED) | col("withdrawn")
        )

    def rejected_lines(self, after: int) -> DataFrame:
        """Return deduplicated lines rejected in batches later than `after`, with `raw` fields."""
        rejected_df = self.table.changes(after).filter(col("verdict") != ACCEPTED)
        *older_versions, latest = list_versions(self.spark, f"{self.store}/deliveries")
        delivery_ids = rejected_df.agg(collect_set("delivery")).first()[0]
        folders = [
            latest.folder,
            *[v.folder for v in older_versions if v.number in delivery_ids],
        ]
        archived_df = reduce(
            DataFrame.union, [read_folder(self.spark, path) for path in folders]
        )
        candidates = prefilter_by_keys(archived_df, rejected_df, ["source_row"])
        raw_df = candidates.select("source_row", struct(*FEED_FIELDS).alias("raw"))
        status_df = broadcast_if_small(rejected_df.drop("withdrawn", "delivery"))
        return newest_per_key(
            raw_df.join(status_df, "source_row"), ["source_row"], ["batch"]
        )


def model_ready_table(spark: SparkSession, store: str) -> KeyedTable:
    return KeyedTable(spark, f"{store}/model_ready", RUNNER_KEY, by_date=True)


def jockey_slot_table(spark: SparkSession, store: str) -> KeyedTable:
    return KeyedTable(spark, f"{store}/jockey_slots", JOCKEY_SLOT)


def history_state_table(spark: SparkSession, store: str) -> KeyedTable:
    return KeyedTable(spark, f"{store}/history_state", ["kind", "entity_id"])


def quarantine_table(spark: SparkSession, store: str) -> KeyedTable:
    return KeyedTable(spark, f"{store}/quarantine", ["source_row"])


def update_quarantine(ledger: Ledger) -> None:
    table = quarantine_table(ledger.spark, ledger.store)
    batch = ledger.last_batch
    if table.last_batch < batch:
        table.upsert(ledger.rejected_lines(after=table.last_batch), batch)


def update_jockey_slots(ledger: Ledger) -> KeyedTable:
    """Apply unprocessed batches to the stored counts, adding runs and subtracting withdrawals."""
    table = jockey_slot_table(ledger.spark, ledger.store)
    batch = ledger.last_batch
    if table.last_batch < batch:
        changed_runs = ledger.changed_runs(after=table.last_batch)
        counts = history.jockey_tallies(
            changed_runs, when(col("withdrawn"), -1).otherwise(1)
        )
        if table.last_batch:
            existing = table.read(
                lambda df: prefilter_by_keys(df, changed_runs, JOCKEY_SLOT)
            )
            sums = [F.sum(name).alias(name) for name in ("runs", "top3")]
            counts = counts.unionByName(existing).groupBy(*JOCKEY_SLOT).agg(*sums)
        table.upsert(counts.withColumn("deleted", col("runs") == 0), batch)
    return table


def update_model_ready(ledger: Ledger) -> None:
    """Upsert the runs in unprocessed batches and any later runs of the same horse or jockey."""
    table = model_ready_table(ledger.spark, ledger.store)
    batch = ledger.last_batch
    if table.last_batch == batch:
        return
    changed_runs = ledger.changed_runs(after=table.last_batch)
    change_count, start_date = changed_runs.agg(count("*"), F.min("race_date")).first()
    if table.last_batch:
        changes = _model_ready_changes(ledger, table, changed_runs, start_date)
    else:
        counts = update_jockey_slots(ledger).read()
        features_df = history.with_jockey_history(
            history.with_horse_history(ledger.runs()), counts
        )
        changes = features_df.select(
            *MODEL_READY_COLUMNS, lit("inserted").alias("change")
        )
    table.upsert(
        changes.withColumn("deleted", col("change") == "deleted"), batch, change_count
    )


def update_history_state(ledger: Ledger) -> None:
    """Update the history records of horses and jockeys affected by unprocessed batches.

    New runs are merged into the stored records. Prior runs are only read for horses and jockeys
    with a withdrawn run, and for horses with a late-arriving run.
    """
    table = history_state_table(ledger.spark, ledger.store)
    batch = ledger.last_batch
    if table.last_batch == batch:
        return
    changed_runs = ledger.changed_runs(after=table.last_batch)
    tasks = [
        lambda: _merge_history_records(table, changed_runs),
        lambda: update_jockey_slots(ledger),
    ]
    records, slots = run_concurrently(ledger.spark, tasks)
    changes = records.filter(~col("is_stale")).drop("is_stale")
    if not (stale_keys := records.filter("is_stale").select(*HISTORY_KEY)).isEmpty():
        changes = changes.unionByName(_rebuilt_records(ledger, slots, stale_keys))
    table.upsert(changes.withColumn("deleted", col("run_count").isNull()), batch)


def refresh_model_ready(spark: SparkSession, feed: Source, store: str) -> DataFrame:
    """Build the model-ready table, or update it incrementally with new and late-arriving lines.

    The updated table matches a full conversion of all lines received so far. Returns its rows and
    those just deleted, with a `change` of 'inserted', 'updated', 'deleted' or 'unchanged'.
    Maintains `deliveries`, `ledger`, `jockey_slots`, `model_ready` and `quarantine`.
    """
    ledger = Ledger(spark, store)
    ledger.record(open_input(spark, feed, store))
    run_concurrently(
        spark, [lambda: update_model_ready(ledger), lambda: update_quarantine(ledger)]
    )
    in_last_batch = col("batch") == ledger.last_batch
    change_type = (
        when(in_last_batch, col("change")).otherwise("unchanged").alias("change")
    )
    entries = model_ready_table(spark, store).entries()
    return entries.filter(in_last_batch | ~col("deleted")).select(
        *MODEL_READY_COLUMNS, change_type
    )


def merge_deliveries(spark: SparkSession, feed: Source, store: str) -> DataFrame:
    """Upsert feed lines, keeping the latest line for each runner.

    This resolves the duplicates that conversion rejects; select `raw.*` from the result for a
    deduplicated feed. Maintains `current_lines`, and `unusable_lines` for lines with no runner key.
    """
    feed_df = repartition_if_small(open_input(spark, feed, store))
    lines = stage(clean_lines(with_raw_fields(feed_df), [*DELIVERY_ORDER, "raw"]))
    latest_lines = newest_in_place(
        triage.filter_valid_keys(lines), RUNNER_KEY, DELIVERY_ORDER
    )
    status_df = lines.select(
        *DELIVERY_ORDER, triage.invalid_key_reason().alias("verdict"), "raw.*"
    )
    current_table = KeyedTable(
        spark, f"{store}/current_lines", RUNNER_KEY, DELIVERY_ORDER
    )
    quarantine = KeyedTable(spark, f"{store}/unusable_lines", ["source_row"])
    run_concurrently(
        spark,
        [
            lambda: current_table.upsert(latest_lines),
            lambda: quarantine.upsert(status_df.dropna(subset="verdict").distinct()),
        ],
    )
    return current_table.read()


def _race_date_filter(lines: DataFrame) -> Column:
    """Build a predicate to prune race dates not in `lines`. Dates are few enough to collect."""
    race_dates = lines.agg(collect_set("race_date")).first()[0]
    date_literals = ", ".join(
        ["NULL", *[f"DATE '{race_date}'" for race_date in race_dates]]
    )
    return expr(f"race_date IN ({date_literals}) OR race_date IS NULL")


def _read_affected_jockey_slots(ledger: Ledger, changed_runs: DataFrame) -> DataFrame:
    slots = update_jockey_slots(ledger)
    return slots.read(lambda df: prefilter_by_keys(df, changed_runs, ["jockey_id"]))


def _merge_history_records(table: KeyedTable, changed_runs: DataFrame) -> DataFrame:
    """Merge new runs into the affected records. A withdrawn run also sets `is_stale`."""
    id_columns = [col("horse_id").alias("horse"), col("jockey_id").alias("jockey")]
    affected_keys = changed_runs.unpivot("withdrawn", id_columns, *HISTORY_KEY)
    existing = None
    if table.last_batch:
        existing = table.read(
            lambda df: prefilter_by_keys(df, affected_keys, HISTORY_KEY)
        )
    records = history.update_history(existing, changed_runs.filter(~col("withdrawn")))
    joined = records.join(
        affected_keys.filter("withdrawn").distinct(), HISTORY_KEY, "full"
    )
    is_stale = coalesce("withdrawn", "is_stale")
    return stage(joined.withColumn("is_stale", is_stale).drop("withdrawn"))


def _rebuilt_records(ledger: Ledger, slots: KeyedTable, keys: DataFrame) -> DataFrame:
    """Recompute the records for `keys` from all their runs. Keys with no runs left get nulls."""
    horses, jockeys = (
        keys.filter(col("kind") == kind).select(col("entity_id").alias(f"{kind}_id"))
        for kind in ("horse", "jockey")
    )
    tasks = [
        lambda: ledger.runs(horses, RUN_HISTORY_COLUMNS),
        lambda: slots.read(lambda df: prefilter_by_keys(df, jockeys, ["jockey_id"])),
    ]
    records = history.compute_current_history(*run_concurrently(ledger.spark, tasks))
    return keys.join(records, HISTORY_KEY, "left")


def _model_ready_changes(
    ledger: Ledger, table: KeyedTable, changed_runs: DataFrame, start_date: date | None
) -> DataFrame:
    """Recompute the rows affected by `changed_runs` and diff them against the stored rows."""
    horses, jockeys = (
        broadcast_if_small(
            changed_runs.groupBy(key).agg(F.min(struct(*SLOT)).alias(f"{key}_since"))
        )
        for key in ("horse_id", "jockey_id")
    )
    slot = struct("race_date", extract_race_number("race_id").alias("race_number"))
    needs_rebuild = (slot >= col("horse_id_since")).eqNullSafe(True)

    def filter_affected(df: DataFrame) -> DataFrame:
        recent_df = df.filter(col("race_date") >= lit(start_date))
        joined = recent_df.join(horses, "horse_id", "left").join(
            jockeys, "jockey_id", "left"
        )
        return joined.filter(slot >= least("horse_id_since", "jockey_id_since"))

    tasks = [
        lambda: history.with_horse_history(ledger.runs(horses=changed_runs)),
        lambda: history.compute_jockey_history(
            _read_affected_jockey_slots(ledger, changed_runs)
        ),
        lambda: stage(table.read(filter_affected).join(horses, "horse_id", "left")),
    ]
    horse_history, jockey_history, existing = run_concurrently(ledger.spark, tasks)
    row_struct = struct(*MODEL_READY_COLUMNS)

    def join_jockey_rate(df: DataFrame, *passthrough_columns: str) -> DataFrame:
        rides = df.drop("jockey_top3_rate").withColumn(
            "race_number", extract_race_number("race_id")
        )
        joined = rides.join(jockey_history, JOCKEY_SLOT, "left")
        return joined.select(
            *passthrough_columns, row_struct.alias("new"), "earlier_rides"
        )

    # Only rebuilt rows need a join to their stored version. The rest only change in jockey rate.
    rebuilt_df = join_jockey_rate(
        horse_history.join(horses, "horse_id").filter(needs_rebuild)
    )
    old_df = existing.filter(needs_rebuild).select(row_struct.alias("old"))
    join_condition = [col("old")[name] == col("new")[name] for name in RUNNER_KEY]
    rate_only_df = existing.filter(~needs_rebuild).withColumn(
        "old_rate", col("jockey_top3_rate")
    )
    old_struct = col("new").withField("jockey_top3_rate", col("old_rate")).alias("old")
    pairs = old_df.join(rebuilt_df, join_condition, "full").unionByName(
        join_jockey_rate(rate_only_df, "old_rate").select(
            old_struct, "new", "earlier_rides"
        )
    )
    fallback_rate = when(col("earlier_rides").isNull(), col("old.jockey_top3_rate"))
    rate = fallback_rate.otherwise(col("new.jockey_top3_rate"))
    return _classify_changes(
        pairs.withColumn("new", col("new").withField("jockey_top3_rate", rate))
    )


def _classify_changes(pairs: DataFrame) -> DataFrame:
    """Return inserted and updated rows with `new` values, and deleted rows with `old` values."""
    old, new = col("old"), col("new")
    column_matches = {
        name: old[name].eqNullSafe(new[name]) for name in MODEL_READY_COLUMNS
    }
    for name in BASE_FEATURES.numeric:
        column_matches[name] |= F.abs(old[name] - new[name]) <= TOLERANCE
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(reduce(and_, column_matches.values()), None)
        .otherwise("updated")
    )
    changes = pairs.select(coalesce(new, old).alias("row"), change_type.alias("change"))
    return changes.dropna(subset="change").select("row.*", "change")
