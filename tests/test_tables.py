import math
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lpad

from podium.errors import DataError, LocationError
from podium.operators.validation import check_feature_table
from podium.plans.conversion import convert_feed
from podium.schema import BASE_FEATURES
from podium.session import (
    broadcast_if_small,
    run_concurrently,
    local_table,
    shared_folder,
    stage,
    temporary_stages,
)
from podium.sources.batches import KeyedTable, append_batch_if_absent, read_batches
from podium.sources.tables import (
    DATE_PARTITION_ROWS,
    glob_paths,
    read_csv_table,
    read_table,
    list_versions,
    write_result,
    write_table,
)
from tests.helpers import (
    csv_bytes,
    make_feed_df,
    make_feed_line,
    make_runner,
    make_runners_df,
)


def stop(_):
    raise InterruptedError


def test_only_complete_versions_are_read(spark, output):
    with pytest.raises(InterruptedError):
        write_table(spark.range(1), output, check=stop)
    with pytest.raises(LocationError, match="no complete table"):
        read_table(spark, output)
    first_version_df = write_table(spark.range(2), output)
    write_table(spark.range(3), output)
    with pytest.raises(InterruptedError):
        write_table(spark.range(4), output, check=stop)
    assert [version.number for version in list_versions(spark, output)] == [1, 2]
    assert (first_version_df.count(), read_table(spark, output).count()) == (2, 3)


def test_csv_round_trip_preserves_strings_numbers_and_nulls(spark, output):
    texts = [
        None,
        "",
        " a ",
        "#",
        "null",
        "007",
        'x,"y"\\',
        "\\N",
        "a\r\nb\nc",
        "d\re",
        "\n",
        '"',
        "髙\u3000",
    ]
    numbers = [None, 0.1 + 0.2, 1e-300, -1 / 3]
    rows = [
        (n, text, numbers[n % 4], date(2020, 2, 29)) for n, text in enumerate(texts)
    ]
    schema = "n int, text string, number double, day date"
    assert (
        sorted(write_result(local_table(spark, rows, schema), output).collect()) == rows
    )
    assert sorted(read_csv_table(spark, output, schema).collect()) == rows


def test_large_table_is_partitioned_by_date_and_preserves_columns(spark, output):
    runners_df = make_runners_df(
        spark, [make_runner(0), make_runner(1), make_runner(1, horse="2")]
    )
    write_table(runners_df, output, about_rows=DATE_PARTITION_ROWS)
    stored_df = read_table(spark, output)
    assert sorted(stored_df.collect()) == sorted(runners_df.collect())
    partitions = sorted(path.split("/")[-2] for path in stored_df.inputFiles())
    assert partitions == ["race_date=2020-01-01", "race_date=2020-01-02"]


def test_external_feature_csv_schema_is_resolved_from_header(spark, tmp_path):
    row = make_runner(horse="007", horse_name='a,"b"\nc', age=None)
    csv_row = {"target": "stale", **row, "age": "NA"}
    (tmp_path / "rows.csv").write_bytes(
        csv_bytes([csv_row, csv_row.values()], "utf-8-sig")
    )
    assert (
        read_table(spark, f"{tmp_path}/rows.csv").collect()
        == make_runners_df(spark, [row]).collect()
    )


@pytest.mark.parametrize(
    "content, problem",
    [
        (b"", "empty"),
        (csv_bytes([make_runner(), make_runner().values()], "cp932"), "not UTF-8"),
        (b"race_id\n1\n", "missing columns age"),
        (
            csv_bytes([make_runner(), make_runner(age="3x").values()], "utf-8"),
            "1 unreadable values in age",
        ),
    ],
)
def test_rejects_invalid_feature_csv(spark, tmp_path, content, problem):
    (tmp_path / "rows.csv").write_bytes(content)
    with pytest.raises(DataError, match=problem):
        read_table(spark, f"{tmp_path}/rows.csv")


def test_temporary_stages_cleans_up_only_data_staged_in_context(spark):
    retained_df = stage(spark.range(3))
    with temporary_stages(spark):
        (temp_df,) = run_concurrently(spark, [lambda: stage(spark.range(2))])
        temp_files = temp_df.inputFiles()
        assert temp_df.count() == 2
    assert temp_files and not any(glob_paths(spark, path) for path in temp_files)
    assert retained_df.count() == 3 and stage(retained_df).count() == 3


def test_batch_append_is_idempotent(spark, output):
    for batch_id in (1, 2, 2, 1):
        append_batch_if_absent(spark.range(batch_id), output, batch_id)
    assert read_batches(spark, output).count() == 3
    assert read_batches(spark, output, after=1).count() == 2


@pytest.mark.parametrize("compact_every", [2, 16])
def test_keyed_table_upsert_keeps_latest_row_per_key(spark, output, compact_every):
    table = KeyedTable(spark, output, ["key"], ["age"], compact_every)
    batches = [
        [("a", 5, "first", False), ("b", 1, "first", False), ("c", 1, "first", False)],
        [("a", 4, "stale", False), ("b", 2, "newer", False)],
        [("c", 3, None, True)],
        [("c", 2, "stale", False), ("b", 2, "resent", False), ("d", 1, None, False)],
    ]
    for rows in batches:
        table.upsert(
            local_table(
                spark, rows, "key string, age int, value string, deleted boolean"
            )
        )
    assert sorted(table.read().collect()) == [
        ("a", 5, "first"),
        ("b", 2, "resent"),
        ("d", 1, None),
    ]
    assert bool(list_versions(spark, f"{output}/snapshots")) == (compact_every == 2)


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([], "no rows"),
        ([make_runner(), make_runner(age=4.0)], "several rows"),
        ([make_runner(horse_name=None)], "missing identifier"),
        ([make_runner(age=-math.inf)], "not finite"),
        ([make_runner(age=math.nan)], "not finite"),
    ],
)
def test_rejects_invalid_feature_table(spark, rows, problem):
    with pytest.raises(DataError, match=problem):
        check_feature_table(make_runners_df(spark, rows), BASE_FEATURES)


def test_feed_without_regular_results_publishes_nothing(spark, output):
    with pytest.raises(DataError, match="no rows"):
        convert_feed(
            spark, make_feed_df(spark, [make_feed_line(race_status_code=1)]), output
        )
    assert not list_versions(spark, f"{output}/model_ready")


@pytest.mark.parametrize(("limit", "hinted"), [(10_000_000, True), (100_000, False)])
def test_broadcast_hint_is_added_only_below_size_threshold(
    spark, capsys, limit, hinted
):
    keys_df = spark.range(1000).select(
        lpad(col("id").cast("string"), 200, "0").alias("key")
    )
    broadcast_if_small(keys_df, limit).explain(extended=True)
    assert ("broadcast" in capsys.readouterr().out) == hinted


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(LocationError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
