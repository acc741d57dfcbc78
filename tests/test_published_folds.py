from datetime import date

import pytest

from podium.errors import DataError, LocationError
from podium.reporting.published import FOLD_TABLE, published_fold_metrics

PERIODS = "2020-01-01,2020-01-31,2020-02-01,2020-02-29"
DAYS = [date.fromisoformat(day) for day in PERIODS.split(",")]
PUBLISHED_FOLD_METRICS = [display_name for _, display_name in FOLD_TABLE.values()]


def write_folds_csv(tmp_path, *lines):
    (tmp_path / "folds.csv").write_text("\n".join(lines), "utf-8")
    return f"{tmp_path}/folds.csv"


def test_publishes_experimental_folds_sorted_by_model_and_fold(spark, tmp_path):
    csv_path = write_folds_csv(
        tmp_path,
        ",".join(["version", *FOLD_TABLE, "experiment"]),
        f'Experimental,"森, 2",10,{PERIODS},90,30,9,3,0.3,0.7,0.4,0.6,0.48,,x',
        f"Baseline,B,1,{PERIODS},90,30,9,3,0.3,0.7,0.4,0.6,0.48,0.7,x",
        'Experimental,"森, 2",2,,,2020-02-01,2020-02-29,0,30,0,3,0.25,1,0,0,0,0.1234567890123,x',
    )
    published_df = published_fold_metrics(spark, csv_path)
    assert published_df.columns == ["Experiment", *PUBLISHED_FOLD_METRICS]
    assert published_df.collect() == [
        (
            "x",
            "森, 2",
            2,
            None,
            None,
            *DAYS[2:],
            0,
            30,
            0,
            3,
            0.25,
            1,
            0,
            0,
            0,
            0.1234567890123,
        ),
        ("x", "森, 2", 10, *DAYS, 90, 30, 9, 3, 0.3, 0.7, 0.4, 0.6, 0.48, None),
    ]


def test_file_with_display_names_and_no_version_column_keeps_all_records(
    spark, tmp_path
):
    csv_path = write_folds_csv(
        tmp_path,
        ",".join(PUBLISHED_FOLD_METRICS),
        f"B,1,{PERIODS},90,30,9,3,0.3,0.7,0.4,0.6,0.48,0.7",
    )
    (row,) = published_fold_metrics(spark, csv_path).collect()
    assert (row["Experiment"], row["Validation Top3 Rate"], row["ROC-AUC"]) == (
        None,
        0.3,
        0.7,
    )


def test_errors_identify_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(LocationError, match="absent.csv"):
        published_fold_metrics(spark, f"{tmp_path}/absent.csv")
    with pytest.raises(DataError, match="missing columns f1, roc_auc"):
        published_fold_metrics(
            spark, write_folds_csv(tmp_path, ",".join(PUBLISHED_FOLD_METRICS[:-2]))
        )
