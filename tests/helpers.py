"""Synthetic test data builders and result comparison helpers."""

import csv
import io
import math
import random
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.types import StructType

from podium.schema import BASE_FEATURES, FEED_FIELDS, FEED_SCHEMA, PREDICTION_SCHEMA
from podium.session import local_table

FIRST_DAY = date(2020, 1, 1)
CARD_SCHEMA = (
    "race_id string, horse_id string, racecourse string, race_class_name string, "
    "field_size int, horse_number int"
)


def make_df(spark, records, schema):
    fields = StructType.fromDDL(schema)
    return local_table(
        spark,
        [[record.get(name) for name in fields.names] for record in records],
        fields,
    )


def make_feed_line(on=0, **overrides):
    """Build a feed line with valid defaults, dated `on` days after `FIRST_DAY`."""
    day = FIRST_DAY + timedelta(on)
    defaults = {
        "year_2digit": day.year % 100,
        "month": day.month,
        "day": day.day,
        "meeting_round": 1,
        "racecourse": "東京",
        "meeting_day": 1,
        "race_number": 1,
        "race_class_name": "未勝利",
        "surface": "芝",
        "distance_m": 1600,
        "track_condition": "良",
        "horse_name": "アオバ",
        "sex": "牡",
        "age": 3,
        "carried_weight": 55,
        "field_size": 10,
        "horse_number": 1,
        "finish_position": 1,
        "race_status_code": 0,
        "horse_weight": 480,
        "horse_id": "001",
        "jockey_id": "01",
    }
    merged = {**dict.fromkeys(FEED_FIELDS, ""), **defaults, **overrides}
    return {
        name: str(value) if name in FEED_FIELDS and value is not None else value
        for name, value in merged.items()
    }


def add_ingest_metadata(lines):
    """Add sequential `source_row` and `received_at` values to lines that do not set them."""
    start = datetime(2021, 1, 1)
    return [
        {
            "source_row": row_number,
            "received_at": start + timedelta(hours=row_number),
            **fields,
        }
        for row_number, fields in enumerate(lines, start=1)
    ]


def make_feed_df(spark, lines):
    return make_df(spark, add_ingest_metadata(lines), FEED_SCHEMA)


def random_feed_lines(count, seed):
    """Generate many races for a few horses, with shared slots, duplicates, nulls and redeliveries."""
    choice = random.Random(seed).choice
    lines = add_ingest_metadata(
        make_feed_line(
            on=choice([0, 1, 2, 30, 90, 180, 181, 182, 270, 400]),
            race_number=choice([1, 2, 11]),
            racecourse=choice(
                ["東京", "京都", "中 山", "中山", "阪神", "札幌", "函館", "小倉"]
            ),
            meeting_day=choice([1, 2]),
            horse_id=choice(
                ["000"] * 6 + ["001", "01", "002", "003", "004", "005", " 005", ""]
            ),
            jockey_id=choice(["00000000", "00000000", "1", "01", "2"]),
            distance_m=choice([1200, 1600, "1600.0", None]),
            surface=choice(["芝", "ダ", "ダート", ""]),
            horse_weight=choice([470, 476, 488, 0]),
            finish_position=choice(range(9)),
            race_status_code=choice([0] * 9 + [1]),
        )
        for _ in range(count)
    )
    return lines + lines[::17]


def csv_bytes(records, encoding="cp932", **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue().encode(encoding)


def make_result_file(lines, **dialect):
    return csv_bytes(
        [[fields[name] for name in FEED_FIELDS] for fields in lines], **dialect
    )


def make_runner(on=0, race=1, horse="001", **values):
    """Build a model-ready row with a non-null default for every feature."""
    day = FIRST_DAY + timedelta(on)
    return {
        **dict.fromkeys(BASE_FEATURES.numeric, 1.0),
        "race_id": f"R{day:%Y%m%d}_東京_01_01_{race:02d}",
        "race_date": day,
        "horse_id": horse,
        "horse_name": f"馬{horse}",
        "jockey_id": "01",
        "finish_position": 1,
        "sex": "牡",
        "surface": "芝",
        "track_condition": "良",
        **values,
    }


def learnable_runners(count=480, days=12, seed=5):
    """Generate rows whose finish position depends on recent form.

    Includes nulls, low-cardinality features and a category that appears only on the last day.
    """
    rng = random.Random(seed)
    rows = []
    for index in range(count):
        day_offset = index % days
        form = rng.randint(1, 12)
        jockey_rate = rng.randint(0, 10) / 10
        top3_prob = 1 / (1 + math.exp(0.5 * form - 2 * jockey_rate - 1))
        rows.append(
            make_runner(
                on=day_offset,
                race=index % 5 + 1,
                horse=f"{index:04d}",
                age=float(rng.randint(2, 7)),
                gate_number=float(rng.randint(1, 10)),
                horse_weight=rng.choice([None, *map(float, range(440, 520, 4))]),
                avg_finish_last3=rng.choice([None] + [float(form)] * 9),
                jockey_top3_rate=jockey_rate,
                sex=rng.choice(["牡", "牡", "牝", "せん", None]),
                track_condition=rng.choice(
                    ["良", "重", "凍結" if day_offset == days - 1 else "良"]
                ),
                finish_position=(
                    rng.randint(1, 3)
                    if rng.random() < top3_prob
                    else rng.randint(4, 12)
                ),
            )
        )
    return rows


def make_runners_df(spark, rows):
    return make_df(spark, rows, BASE_FEATURES.table_schema)


def make_prediction(horse, probability, **values):
    conditions = {"racecourse": "東京", "field_size": 8.0, "race_class_name": "未勝利"}
    score_fields = {"top3_probability": probability, "scored_at": datetime(2021, 1, 1)}
    return make_runner(
        horse=horse,
        **{**conditions, "relative_horse_number": 0.5, **score_fields, **values},
    )


def make_predictions_df(spark, rows):
    return make_df(spark, rows, PREDICTION_SCHEMA)


def collect_column(df, column, by):
    """Collect one column's values, sorted by the space-separated column names in `by`."""
    return [
        row[column]
        for row in sorted(df.collect(), key=lambda row: [row[n] for n in by.split()])
    ]


def collect_probabilities(scores):
    return {
        (row.race_id, row.horse_id): row.top3_probability for row in scores.collect()
    }


def plan_nodes(df):
    """Return the operator names in a DataFrame's physical plan, before adaptive query execution."""
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    return re.findall(r'"class":"[\w.]+\.(\w+)Exec"', plan.toJSON())


def connect_duckdb(data_dir=None, **dataframes):
    """Open a DuckDB connection with views over `data_dir`'s tables and the given DataFrames."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet") if data_dir else []:
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection


def assert_same_rows(actual, expected):
    """Assert that two collections of rows match in any order, within floating-point tolerance."""

    def sort_rows(rows):
        def sort_key(row):
            return [repr(round(v, 5) + 0.0 if isinstance(v, float) else v) for v in row]

        return sorted(map(tuple, rows), key=sort_key)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9, abs=1e-10) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
