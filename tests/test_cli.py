import json

import pytest

from podium import cli
from podium.sources.tables import read_table


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_help_includes_docstring(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_converted_to_parameter_types():
    parse = cli.build_argument_parser().parse_args
    options = parse(
        [
            "cross-validate",
            "in",
            "out",
            "--models",
            "KNN",
            "Extra Trees",
            "--folds",
            "3",
        ]
    )
    assert (options.data, options.models, options.folds) == (
        "in",
        ["KNN", "Extra Trees"],
        3,
    )
    options = parse(
        ["explain-races", "in", "out", "--service", "json:loads", "--connections", "2"]
    )
    assert (options.service, options.connections) == (json.loads, 2)


def test_job_runs_with_input_and_output_paths(spark, tiny_data, output, capsys):
    assert cli.main(["convert-feed", f"{tiny_data}/race_results.parquet", output]) == 0
    assert "jockey_top3_rate" in capsys.readouterr().out
    assert read_table(spark, f"{output}/model_ready").count() > 900


def test_missing_input_prints_error_and_returns_nonzero_exit_code(
    spark, output, capsys
):
    assert cli.main(["convert-feed", f"{output}-absent", output]) == 1
    assert "no complete table" in capsys.readouterr().err


def test_predefined_query_runs_by_name(spark, tiny_data, output, capsys):
    assert (
        cli.main(["query", "missing_feature_cells", tiny_data, "--output", output]) == 0
    )
    assert read_table(spark, output).count() == 17
    assert cli.main(["query", "table", tiny_data]) == 1
    assert "race_lookup" in capsys.readouterr().err
