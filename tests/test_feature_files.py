import csv
import io
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from podium.errors import DataError
from podium.plans.features import load_feature_files
from podium.queries import features
from podium.schema import BASE_FEATURES, FINAL_FEATURES, MODEL_READY_COLUMNS
from podium.session import local_table
from podium.sources.feature_files import (
    check_files,
    compare_with_baselines,
    parse_typed_records,
    filter_valid_records,
)
from podium.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    collect_column,
    csv_bytes,
    make_prediction,
    make_runner,
)


def make_feature_csv(rows, header=MODEL_READY_COLUMNS, encoding="utf-8"):
    return csv_bytes(
        [header, *[[row.get(name) for name in header] for row in rows]], encoding
    )


def make_files_df(spark, contents, baselines=None):
    rows = [
        (n, (baselines or {}).get(n), content)
        for n, content in enumerate(contents, start=1)
    ]
    return local_table(
        spark, rows, "file_id bigint, baseline_file_id bigint, content binary"
    )


def test_check_files_assigns_first_matching_status(spark):
    invalid_header = [
        {"age": "Age", "sex": " sex"}.get(name, name) for name in MODEL_READY_COLUMNS
    ]
    # Synthetic files, deliberately corrupted for this test.
    cases = [
        (
            make_feature_csv(
                [make_runner()], ["extra", *MODEL_READY_COLUMNS[::-1]], "utf-8-sig"
            ),
            "ok",
            [],
            1,
        ),
        (
            make_feature_csv([make_runner()], encoding="cp932"),
            "bad_encoding",
            None,
            None,
        ),
        (None, "empty", None, None),
        (b"\xef\xbb\xbf\n", "empty", None, None),
        (
            make_feature_csv([make_runner()], invalid_header) + b"ragged",
            "bad_layout",
            None,
            None,
        ),
        (make_feature_csv([], invalid_header), "missing_columns", ["age", "sex"], 0),
        (make_feature_csv([]), "no_rows", [], 0),
    ]
    results = sorted(
        check_files(make_files_df(spark, [case[0] for case in cases])).collect()
    )
    assert [(r.status, r.missing_columns, r.record_count) for r in results] == [
        c[1:] for c in cases
    ]


def test_records_are_parsed_with_strict_type_validation(spark):
    cases = [
        (
            make_runner(
                age=" +3e0 ",
                sex="NA",
                horse_name=" x ",
                horse_weight="NaN",
                finish_position="4.0",
            ),
            None,
        ),
        (make_runner(race_date="2020-1-01"), "bad_date"),
        (make_runner(race_date="2019-02-29"), "bad_date"),
        (make_runner(race_date=" 2020-01-01"), "bad_date"),
        (make_runner(finish_position="NA"), "bad_finish"),
        (make_runner(finish_position=100), "bad_finish"),
        *[
            (make_runner(age=text), "bad_number")
            for text in ("inf", "nan", " ", "\t3", "three", "1e999")
        ],
    ]
    header = ["target", *MODEL_READY_COLUMNS[::-1]]
    content = make_feature_csv([{**row, "target": 1} for row, _ in cases], header)
    records = sorted(parse_typed_records(make_files_df(spark, [content])).collect())
    assert [record.fault for record in records] == [fault for _, fault in cases]
    valid_record = records[0]
    assert (
        valid_record.age,
        valid_record.sex,
        valid_record.horse_name,
        valid_record.horse_weight,
    ) == (3, None, " x ", None)
    assert (
        valid_record.horse_id,
        valid_record.finish_position,
        valid_record.target,
    ) == ("001", 4, 0)
    assert valid_record.raw_fields is None


def test_duplicate_column_name_uses_first_occurrence(spark):
    row = [make_runner(age=5)[name] for name in MODEL_READY_COLUMNS]
    content = csv_bytes([[*MODEL_READY_COLUMNS, "age"], [*row, "junk"]], "utf-8")
    (record,) = filter_valid_records(
        parse_typed_records(make_files_df(spark, [content]))
    ).collect()
    assert record.age == 5


def test_baselines_are_compared_as_typed_multisets(spark):
    a = make_runner(horse="a", age=None, weight_change=0.0)
    b = make_runner(horse="b")
    contents = [
        make_feature_csv([a, a, b]),
        make_feature_csv(
            [{**b, "age": "1"}, {**a, "weight_change": "-0"}, {**a, "age": "NA"}]
        ),
        make_feature_csv([a, b, b, {**b, "horse_name": "other"}]),
        make_feature_csv([{**a, "race_date": "never"}]),
        make_feature_csv([]),
        make_feature_csv([a]),
    ]
    files_df = make_files_df(spark, contents, baselines={2: 1, 3: 1, 4: 1, 5: 1, 6: 99})
    comparison_df = compare_with_baselines(
        check_files(files_df), filter_valid_records(parse_typed_records(files_df))
    )
    assert sorted(comparison_df.collect()) == [
        (2, 1, 3, 3, 0, 0, True),
        (3, 1, 3, 4, 1, 2, False),
        (4, 1, 3, 0, 3, 0, False),
        (5, 1, None, None, None, None, False),
        (6, 99, None, None, None, None, False),
    ]


def test_loads_single_final_feature_file_and_quarantines_invalid_records(
    spark, tmp_path, output
):
    rows = [
        make_prediction("a", 0),
        make_prediction("b", 0, finish_position=5),
        make_prediction("c", 0, field_size="x"),
    ]
    path = tmp_path / "final.csv"
    path.write_bytes(make_feature_csv(rows, FINAL_FEATURES.table_columns))
    loaded_df = load_feature_files(
        spark, str(path), output, feature_set="race_conditions"
    )
    assert collect_column(loaded_df, "field_size", "record_number") == [8, 8]
    (invalid_record,) = read_table(spark, f"{output}/quarantine").collect()
    assert (invalid_record.record_number, invalid_record.fault) == (3, "bad_number")
    assert "x" in invalid_record.raw_fields


def test_rejects_file_with_single_class_and_all_null_feature(spark, tmp_path, output):
    path = tmp_path / "winners.csv"
    path.write_bytes(make_feature_csv([make_runner(age=None)]))
    with pytest.raises(DataError, match="only one class occurs; age is entirely null"):
        load_feature_files(spark, str(path), output)


def reference_typed_record(fields: dict) -> tuple | None:
    values = {
        name: None if fields[name] in ("", "NA", "NaN") else fields[name]
        for name in MODEL_READY_COLUMNS
    }
    try:
        for name in (*BASE_FEATURES.numeric, "finish_position"):
            if values[name] is not None:
                values[name] = float(re.sub(r"[^-+.eE0-9 ]", "?", values[name]))
        race_date = date.fromisoformat(fields["race_date"])
    except ValueError:
        return None
    is_valid = race_date.isoformat() == fields["race_date"] and values[
        "finish_position"
    ] in range(100)
    return tuple({**values, "race_date": race_date}.values()) if is_valid else None


@pytest.fixture(scope="module")
def exported(small_data):
    """Return the files table and each readable file's typed records (None for invalid ones)."""
    files = pd.read_parquet(f"{small_data}/feature_files.parquet")
    records = {}
    for file in files.itertuples():
        try:
            text = io.StringIO((file.content or b"").decode("utf-8-sig"), newline="")
            header, *rows = [
                fields for fields in csv.reader(text, strict=True) if fields
            ]
        except (ValueError, csv.Error):
            continue
        if {len(row) for row in rows} == {len(header)} and set(header) >= set(
            MODEL_READY_COLUMNS
        ):
            records[file.file_id] = [
                reference_typed_record(dict(zip(header[::-1], row[::-1])))
                for row in rows
            ]
    return files, records


def test_all_exported_records_are_loaded_or_reported_invalid(
    spark, small_data, exported
):
    _, records = exported
    valid_files = (
        features.feature_file_checks(spark, small_data).where("status = 'ok'").collect()
    )
    assert {row.file_id: row.record_count for row in valid_files} == {
        file_id: len(rows) for file_id, rows in records.items()
    }
    expected = [
        (file_id, record_number, *row[:-1], int(row[-1]), int(row[-1] <= 3))
        for file_id, rows in records.items()
        for record_number, row in enumerate(rows, start=1)
        if row
    ]
    assert_same_rows(features.load_feature_files(spark, small_data).collect(), expected)
    invalid_records = features.unusable_feature_records(spark, small_data).collect()
    assert len(invalid_records) + len(expected) == sum(map(len, records.values()))
    assert {records[row.file_id][row.record_number - 1] for row in invalid_records} == {
        None
    }


def test_baseline_preserved_query_matches_reference(spark, small_data, exported):
    files, records = exported
    expected = []
    for file in files.dropna(subset="baseline_file_id").itertuples():
        file_ids, counts = (file.file_id, int(file.baseline_file_id)), [None] * 4
        if set(file_ids) <= set(records):
            experiment, baseline = (
                Counter(filter(None, records[file_id])) for file_id in file_ids
            )
            counts = [
                counter.total()
                for counter in (
                    baseline,
                    experiment,
                    baseline - experiment,
                    experiment - baseline,
                )
            ]
        expected.append((*file_ids, *counts, counts[2:] == [0, 0]))
    assert_same_rows(features.baseline_preserved(spark, small_data).collect(), expected)


def test_split_leak_check_finds_races_spanning_multiple_date_blocks(
    spark, small_data, exported
):
    dates_by_race = defaultdict(list)
    for race_id, day, *_ in filter(None, sum(exported[1].values(), [])):
        if race_id:
            dates_by_race[race_id].append(day)
    distinct_dates = sorted(set(sum(dates_by_race.values(), [])))
    blocks = np.array_split(distinct_dates[: 3 * len(distinct_dates) // 4], 6)
    block_by_date = defaultdict(
        lambda: 7, {day: n for n, block in enumerate(blocks, 1) for day in block}
    )
    expected = [
        (
            race_id,
            len(dates),
            min(dates),
            max(dates),
            first_block,
            last_block,
            last_block == 7,
        )
        for race_id, dates in dates_by_race.items()
        if (first_block := block_by_date[min(dates)])
        != (last_block := block_by_date[max(dates)])
    ]
    assert expected
    assert_same_rows(features.split_leak_check(spark, small_data).collect(), expected)
