"""Command-line interface with one subcommand per job and arguments derived from its signature."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from podium.errors import PodiumError
from podium.plans import (
    chain,
    conversion,
    evaluation,
    features,
    incremental,
    profiling,
    publishing,
    training,
)
from podium.queries.by_name import query
from podium.reporting.published import published_fold_metrics, published_metrics
from podium.reporting.service import Connector
from podium.session import build_session
from podium.streaming import jobs as streams

JOBS = (
    conversion.read_result_files,
    conversion.convert_result_files,
    conversion.triage_feed,
    conversion.convert_feed,
    conversion.extract_conditions,
    incremental.merge_deliveries,
    incremental.refresh_model_ready,
    features.load_feature_files,
    features.add_history_counts,
    features.add_distance_band_rate,
    features.add_race_conditions,
    profiling.history_count_stats,
    profiling.distance_rate_stats,
    profiling.distance_band_distribution,
    profiling.race_condition_stats,
    profiling.race_condition_category_counts,
    training.train_base_model,
    training.train_final_model,
    training.score_final_model,
    training.evaluate_final_model,
    evaluation.compare_models,
    evaluation.cross_validate,
    evaluation.cross_validate_training_period,
    evaluation.experiment_on_fixed_split,
    evaluation.experiment_across_folds,
    chain.feed_to_ranked_predictions,
    chain.result_files_to_ranked_predictions,
    publishing.list_races,
    publishing.show_race,
    publishing.merge_drafts,
    publishing.explain_races,
    publishing.write_reports,
    publishing.fetch_report,
    publishing.analyse_held_out_races,
    published_metrics,
    published_fold_metrics,
    streams.stream_result_files,
    streams.stream_model_ready,
    streams.stream_history_state,
    streams.stream_scores,
    streams.stream_daily_metrics,
    query,
)

# argparse settings keyed by parameter type annotation. Other types are parsed as strings.
_OPTION_STYLES = {
    bool: {"action": "store_true"},
    float: {"type": float},
    int: {"type": int},
    int | None: {"type": int},
    evaluation.Models: {"nargs": "+", "metavar": "NAME"},
    Connector | None: {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
}


def build_argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="podium", description="Spark jobs for horse race results."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help="default: %(default)s",
                    **_OPTION_STYLES.get(parameter.annotation, {}),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print a preview of its result. Return 1 if the job raises `PodiumError`."""
    options = vars(build_argument_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = job(build_session(f"podium {job.__name__}"), **options)
    except PodiumError as error:
        print(f"podium: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    else:
        print(result)
    return 0
