"""Look up and run the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from podium.errors import PodiumError
from podium.queries import features, feed, metrics, models, preparation, races, streams
from podium.sources.tables import require_no_overlap, write_table


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (feed, features, preparation, models, metrics, races, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run a predefined query over a data directory, and write its result if an output is given."""
    queries = discover_queries()
    if name not in queries:
        raise PodiumError(f"unknown query {name!r}; choose from {', '.join(queries)}")
    if output is None:
        return queries[name](spark, data_dir)
    require_no_overlap(spark, output, data_dir)
    return write_table(queries[name](spark, data_dir), output)
