import csv
import hashlib
import io
from pathlib import Path

import pandas as pd
import pytest

from podium.errors import DataError, LocationError
from podium.plans import conversion, features
from podium.queries import feed, models, streams, table
from podium.queries.sql import load_sql
from podium.schema import FEED_FIELDS, FINAL_FEATURES, MODEL_READY_COLUMNS
from podium.session import local_table
from podium.sources.delivered import (
    UTF8,
    CsvFormat,
    read_delivered_files,
    with_parsed_csv,
)
from podium.sources.result_files import accepted_records, file_manifest, scan_files
from podium.sources.tables import (
    current_folder,
    latest_version,
    read_csv_table,
    read_table,
)
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_column,
    csv_bytes,
    connect_duckdb,
    make_feed_df,
    make_feed_line,
    plan_nodes,
    collect_probabilities,
    make_result_file,
)


def create_scanned_files_df(spark, contents):
    rows = [
        (file_id, f"{file_id}.csv", content)
        for file_id, content in enumerate(contents, start=1)
    ]
    return scan_files(
        local_table(spark, rows, "file_id bigint, file_name string, content binary")
    )


def write_result_files(folder: Path, **contents: bytes) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / f"{name}.csv").write_bytes(content)
    return str(folder)


def test_manifest_assigns_first_matching_status(spark):
    valid_content = make_result_file([make_feed_line(), make_feed_line()])
    # Synthetic files, including deliberately corrupted ones.
    expected = [
        (valid_content, "ok", 2),
        (valid_content, "repeat", 2),
        (b"\n" + valid_content.rstrip(), "ok", 2),
        (None, "empty", None),
        (b"", "empty", None),
        (b"\r\n\n", "empty", None),
        (b"\x81," + valid_content, "bad_encoding", None),
        (valid_content + b"," * 51 + b'"cut off', "bad_layout", None),
        (valid_content + b"," * 51 + b'"cut off\n', "bad_layout", None),
        (valid_content + b" \n", "bad_layout", None),
        (valid_content + b'""\n', "bad_layout", None),
        (csv_bytes([["x"] * 53]), "bad_layout", None),
        (csv_bytes([["x"] * 53]), "bad_layout", None),
    ]
    manifest = sorted(
        file_manifest(
            create_scanned_files_df(spark, [content for content, _, _ in expected])
        ).collect()
    )
    assert [(row.status, row.record_count) for row in manifest] == [
        case[1:] for case in expected
    ]
    assert (manifest[0].byte_count, manifest[0].sha256) == (
        len(valid_content),
        hashlib.sha256(valid_content).hexdigest(),
    )
    assert (manifest[3].byte_count, manifest[3].sha256) == (
        0,
        hashlib.sha256().hexdigest(),
    )


def test_fields_round_trip_across_quoting_and_line_endings(spark):
    texts = [
        "㈱髙～",
        " 007 ",
        "NaN",
        "",
        'a,"b"',
        "ソ\\",
        "x\r\ny\n\nz",
        "x\ry",
        "\0",
        "長" * 200_000,
    ]
    lines = [
        make_feed_line(year_2digit=text, owner_name=text, pci_like_index=text)
        for text in texts
    ]
    contents = [
        make_result_file(lines, lineterminator="\n"),
        make_result_file(lines, lineterminator="\r\n\r\n", quoting=csv.QUOTE_ALL),
    ]
    files_df = create_scanned_files_df(spark, contents)
    assert sorted(accepted_records(files_df, file_manifest(files_df)).collect()) == [
        (file_id, record_number, *[fields[name] for name in FEED_FIELDS])
        for file_id in (1, 2)
        for record_number, fields in enumerate(lines, start=1)
    ]


def test_bare_carriage_return_and_embedded_quote_are_parsed_literally(spark):
    files_df = create_scanned_files_df(spark, [b'a\rb,5"x' + b"," * 50])
    (record,) = accepted_records(files_df, file_manifest(files_df)).collect()
    assert (record.year_2digit, record.month) == ("a\rb", '5"x')


@pytest.fixture(scope="module")
def delivered_records(small_data):
    """Parse valid, deduplicated files sequentially into (file_id, SHA-256, record number, fields)."""
    records, seen = [], set()
    files_pdf = pd.read_parquet(f"{small_data}/result_files.parquet")
    for file in files_pdf.sort_values("file_id").itertuples():
        content = file.content or b""
        try:
            text = io.StringIO(content.decode("cp932"), newline="")
            parsed = [fields for fields in csv.reader(text, strict=True) if fields]
        except (UnicodeDecodeError, csv.Error):
            continue
        if content not in seen and all(len(fields) == 52 for fields in parsed):
            digest = hashlib.sha256(content).hexdigest()
            records += [
                (file.file_id, digest, *record) for record in enumerate(parsed, start=1)
            ]
        seen.add(content)
    return records


def test_reads_all_records_from_valid_result_files(
    spark, small_data, delivered_records
):
    expected = [
        (file_id, record_number, *fields)
        for file_id, _, record_number, fields in delivered_records
    ]
    assert sorted(feed.read_result_files(spark, small_data).collect()) == expected
    valid_files = (
        feed.result_file_manifest(spark, small_data).where("status = 'ok'").collect()
    )
    expected_counts = {
        digest: record_number for _, digest, record_number, _ in delivered_records
    }
    assert {row.sha256: row.record_count for row in valid_files} == expected_counts


def test_batch_and_streaming_file_ingestion_match_equivalent_feed(
    spark, small_data, delivered_records
):
    lines = [dict(zip(FEED_FIELDS, fields)) for *_, fields in delivered_records]
    connection = connect_duckdb(race_results=make_feed_df(spark, lines))
    converted = connection.sql(load_sql("model_ready")).fetchall()
    assert_same_rows(feed.convert_result_files(spark, small_data).collect(), converted)

    streamed_df = streams.stream_result_files(spark, small_data)
    select_list = ", ".join(streamed_df.columns[2:])
    cleaned = connection.sql(
        f"SELECT {select_list} FROM ({load_sql('clean_results')}) ORDER BY source_row"
    )
    expected = [
        (*record[1:3], *row)
        for record, row in zip(delivered_records, cleaned.fetchall())
    ]
    assert_same_rows(streamed_df.collect(), expected)


def test_ranked_predictions_from_result_files_match_reference(
    spark, small_data, delivered_records
):
    lines = [dict(zip(FEED_FIELDS, fields)) for *_, fields in delivered_records]
    connection = connect_duckdb(race_results=make_feed_df(spark, lines))
    converted_pdf, conditions_pdf = (
        connection.sql(load_sql(name)).df()
        for name in ("model_ready", "extract_race_conditions")
    )
    features_pdf = converted_pdf.merge(conditions_pdf.dropna())
    data = brute_force.prepare(features_pdf, FINAL_FEATURES)

    ranked_df = models.result_files_to_ranked_predictions(spark, small_data)

    expected_scores = data.by_key(brute_force.fit_logistic(data)[1])
    assert collect_probabilities(ranked_df) == pytest.approx(expected_scores, rel=0.02)
    actual_pdf = ranked_df.drop("race_date").toPandas()
    assert len(actual_pdf.merge(features_pdf)) == len(actual_pdf)
    race_groups = actual_pdf.sort_values("race_rank").groupby("race_id")
    assert race_groups.top3_probability.is_monotonic_decreasing.all()
    assert (race_groups.race_rank.max() == race_groups.size()).all()


@pytest.mark.parametrize("encoding, python_steps", [(UTF8, 0), ("cp932", 1)])
def test_plan_uses_single_python_udf_only_for_non_utf8_decoding(
    spark, tiny_data, encoding, python_steps
):
    parsed_df = with_parsed_csv(
        table(spark, tiny_data, "result_files"), CsvFormat(encoding)
    )
    nodes = plan_nodes(parsed_df.where("fault IS NULL AND record_count > 0"))
    assert sum("Python" in node or "Arrow" in node for node in nodes) == python_steps


def test_folder_scan_includes_hidden_nested_and_empty_files(spark, tmp_path):
    folder = write_result_files(
        tmp_path / "files", **{".hidden": b"1", "_late": b"2", "a b": b""}
    )
    write_result_files(tmp_path / "files/_more", c=b"3")
    (tmp_path / "files/_SUCCESS").touch()
    (tmp_path / "files/nothing").mkdir()
    actual = sorted(read_delivered_files(spark, folder).collect())
    assert [(row[0], row[1].partition("/files/")[2], row[2]) for row in actual] == [
        (1, ".hidden.csv", b"1"),
        (2, "_late.csv", b"2"),
        (3, "_more/c.csv", b"3"),
        (4, "a%20b.csv", b""),
    ]
    assert read_delivered_files(spark, f"{folder}/_late.csv").first().content == b"2"


def test_converts_result_folder_to_sorted_csv(spark, tmp_path, output):
    horse_name = 'ア,"オ"\nバ'
    folder = write_result_files(
        tmp_path / "files of 100%",
        a=make_result_file(
            [
                make_feed_line(7, horse_number=10, horse_name=horse_name),
                make_feed_line(7, horse_id="9", horse_number=2),
            ]
        ),
        b=make_result_file([make_feed_line(0), make_feed_line(3, horse_id="twice")]),
        c=make_result_file([make_feed_line(3, horse_id="twice")]),
        d=b"",
    )

    converted_df = conversion.convert_result_files(spark, folder, output)

    assert collect_column(converted_df, "days_since_last", "race_id gate_number") == [
        None,
        None,
        7,
    ]
    part_files = sorted(
        Path(current_folder(spark, f"{output}/model_ready").removeprefix("file:")).glob(
            "*.csv"
        )
    )
    written_pdf = pd.concat(
        pd.read_csv(path, dtype=str, encoding="utf-8") for path in part_files
    )
    assert list(written_pdf.columns) == MODEL_READY_COLUMNS
    assert list(written_pdf.race_date) == ["2020-01-01", "2020-01-08", "2020-01-08"]
    assert list(written_pdf.horse_id) == ["001", "9", "001"]
    assert written_pdf.horse_name.iloc[-1] == horse_name
    assert collect_column(
        read_table(spark, f"{output}/quarantine"), "file_id", "file_id"
    ) == [2, 3]
    rejected_df = read_table(spark, f"{output}/refused_files")
    assert rejected_df.select("file_id", "status").collect() == [(4, "empty")]
    summary_df = read_csv_table(
        spark, f"{output}/summary", "input_rows int, valid_rows int, horse_count int"
    )
    assert summary_df.collect() == [(5, 3, 2)]
    history_counts_df = features.add_history_counts(
        spark, f"{output}/model_ready", f"{tmp_path}/counts"
    )
    assert collect_column(
        history_counts_df, "horse_history_count", "race_id gate_number"
    ) == [0, 0, 1]


def test_nothing_is_published_if_input_changes_during_run(
    spark, tmp_path, output, monkeypatch
):
    folder = write_result_files(
        tmp_path / "files", a=make_result_file([make_feed_line()])
    )
    original_model_ready = conversion.model_ready

    def modify_input_and_convert(runs_df):
        write_result_files(
            tmp_path / "files", a=make_result_file([make_feed_line(finish_position=2)])
        )
        return original_model_ready(runs_df)

    monkeypatch.setattr(conversion, "model_ready", modify_input_and_convert)
    with pytest.raises(DataError, match="1 input files changed"):
        conversion.convert_result_files(spark, folder, output)
    assert latest_version(spark, f"{output}/model_ready") == 0


@pytest.mark.parametrize("suffix", ["", "/", "/inside", "/../files", "/.."])
def test_rejects_output_path_overlapping_input(spark, tmp_path, suffix):
    folder = write_result_files(
        tmp_path / "files", a=make_result_file([make_feed_line()])
    )
    with pytest.raises(LocationError, match="outside the input"):
        conversion.convert_result_files(spark, folder, f"file:{folder}{suffix}")
