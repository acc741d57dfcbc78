import random

import pytest
from pyspark.sql import functions as F

from podium.queries import feed, models
from podium.session import run_concurrently, java_charsets, local_table
from podium.sources import delivered
from podium.sources.result_files import RESULT_FILE_FORMAT
from tests.helpers import make_feed_line, make_result_file


@pytest.fixture
def no_python_workers(spark, monkeypatch, tmp_path):
    """Fail every task that starts a Python worker."""
    monkeypatch.setattr(spark.sparkContext, "pythonExec", str(tmp_path / "no-python"))


def make_stored_files_df(spark, directory, contents):
    rows = [
        (file_id, f"{file_id}.csv", content) for file_id, content in enumerate(contents)
    ]
    files_df = local_table(
        spark, rows, "file_id bigint, file_name string, content binary"
    )
    files_df.write.parquet(path := f"{directory}/result_files.parquet")
    return spark.read.parquet(path)


def race_day(day):
    """Build a synthetic result file containing one race with six runners."""
    return make_result_file(
        [
            make_feed_line(
                day=str(day),
                horse_id=n,
                horse_name="㈱髙～",
                horse_number=n,
                finish_position=n,
            )
            for n in "123456"
        ]
    )


def test_jvm_decoding_matches_python_cp932_codec(spark, tmp_path, no_python_workers):
    def reference_decode(content):
        try:
            return content.decode("cp932")
        except UnicodeDecodeError:
            return None

    # Synthetic byte strings, many of them deliberately corrupted for this test.
    boundary_bytes = b"\0\n\r,@\\\x7f\x80\x81\x85\x88\x9f\xa0\xa1\xe0\xfc\xfd\xff"
    rng = random.Random(1)
    contents = [
        b"",
        ("髙a÷あ" * 100_000 + "\uf8f0").encode("cp932"),
        *(number.to_bytes(size) for size in (1, 2) for number in range(256**size)),
        *(
            bytes(rng.choices(boundary_bytes, k=rng.randint(3, 9)))
            for _ in range(10_000)
        ),
    ]
    files_df = make_stored_files_df(spark, tmp_path, contents)
    with java_charsets(spark):
        decoded_df = files_df.select(
            "file_id",
            delivered._decode_content(RESULT_FILE_FORMAT.encoding).alias("text"),
        )
    assert [row.text for row in sorted(decoded_df.collect())] == list(
        map(reference_decode, contents)
    )


def test_concurrent_decoding_restores_legacy_charset_configs(spark, tmp_path):
    files_df = make_stored_files_df(spark, tmp_path, [race_day(1)])
    scans = [
        lambda: delivered.with_parsed_csv(files_df, RESULT_FILE_FORMAT)
        .first()
        .record_count
    ] * 8
    assert run_concurrently(spark, scans) == [6] * 8
    for name in ("javaCharsets", "codingErrorAction"):
        assert spark.conf.get(f"spark.sql.legacy.{name}") == "false"


def test_predictions_are_ranked_from_files_without_python_workers(
    spark, tmp_path, no_python_workers
):
    make_stored_files_df(spark, tmp_path, map(race_day, range(1, 5)))
    ranked_df = models.result_files_to_ranked_predictions(spark, str(tmp_path))
    actual_df = ranked_df.select(
        F.day("race_date"), "horse_name", "horse_id", "race_rank"
    )
    assert sorted(actual_df.collect()) == [
        (4, "㈱髙～", str(rank), rank) for rank in range(1, 7)
    ]


def test_large_files_are_converted_without_python_workers(
    spark, tmp_path, no_python_workers
):
    large_file = make_result_file(
        [make_feed_line(on=7, horse_id="1", owner_name="長" * 2**20)]
    )
    # The last file is synthetic data, deliberately corrupted for this test.
    make_stored_files_df(
        spark, tmp_path, [race_day(1), large_file, race_day(2) + b"\x81"]
    )
    converted_df = feed.convert_result_files(spark, str(tmp_path))
    actual_df = converted_df.select(F.day("race_date"), "horse_id", "days_since_last")
    assert sorted(actual_df.collect()) == [
        *((1, horse, None) for horse in "123456"),
        (8, "1", 7),
    ]
