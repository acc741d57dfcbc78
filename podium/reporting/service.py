"""Calls to an external text generation service from Spark tasks."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, localtimestamp, xxhash64

# Connection factory whose context manager yields a prompt-to-response function. It is called on the
# executors, so credentials are read there and never become part of a query plan.
Connector = Callable[[], AbstractContextManager[Callable[[str], str | None]]]


def request_drafts(
    requests: DataFrame,
    connect: Connector,
    model_name: str,
    max_connections: int | None = None,
    timeout: float = 60.0,
) -> DataFrame:
    """Send each race's `prompt` and return the responses as drafts, with null text on failure.

    At most `max_connections` are open at a time (default: one per core). Calls time out after
    `timeout` seconds. Every evaluation of the result calls the service again, so materialize it
    before use.
    """

    def fetch_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = ExitStack()
        send = _try_call_with_timeout(timeout, lambda: stack.enter_context(connect()))
        try:
            for batch in batches:
                prompts = batch["prompt"].to_pylist()
                responses = [
                    send and _try_call_with_timeout(timeout, send, prompt)
                    for prompt in prompts
                ]
                texts = [
                    response if isinstance(response, str) else None
                    for response in responses
                ]
                yield batch.select(["race_id"]).append_column(
                    "response_text", pa.array(texts, "str")
                )
        finally:
            with suppress(Exception):
                stack.close()

    num_partitions = (
        max_connections or requests.sparkSession.sparkContext.defaultParallelism
    )
    prompts = requests.select("race_id", "prompt").repartition(
        num_partitions, "race_id"
    )
    return prompts.mapInArrow(
        fetch_responses, "race_id string, response_text string"
    ).select(
        xxhash64("race_id", localtimestamp()).alias("draft_id"),
        "race_id",
        localtimestamp().alias("requested_at"),
        lit(model_name).alias("model_name"),
        "response_text",
    )


def _try_call_with_timeout(timeout: float, func: Callable, *args):
    """Return `func(*args)`, or None on error or timeout. A hung call's thread is left running."""
    pool = ThreadPoolExecutor(1)
    try:
        return pool.submit(func, *args).result(timeout)
    except Exception as error:
        # Log only the exception type, since the message may contain credentials.
        logging.getLogger(__name__).warning(
            "the text service failed: %s", type(error).__name__
        )
        return None
    finally:
        pool.shutdown(wait=False)
