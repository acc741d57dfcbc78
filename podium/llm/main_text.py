"""Extract the main text of web pages, using a suffix array over the pages of each host.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings that
occur on distinct pages. Repetition alone does not imply boilerplate, since articles get quoted and
republished. Repeat coverage is therefore aggregated per template container (the `box` column). A
container whose text is mostly repeated across the host is treated as boilerplate, unless it is the
page's main container.

Boilerplate that appears only once on a host, such as a reader comment or the menu of a single-page
site, cannot be detected by repetition, so the remaining blocks are then filtered by markup flags.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    every,
    min_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from podium.errors import PodiumError
from podium.llm.arrays import flatten, build_list_array, offsets_to_row_indices
from podium.llm.host_repeats import compute_repeat_coverage
from podium.llm.host_shards import (
    Shard,
    map_shards,
    list_shard_pages,
    build_host_shards,
)
from podium.llm.html_blocks import DECLARED_CONTENT, FURNITURE, MOSTLY_LINKS
from podium.session import broadcast_if_small, eager_shuffle_cleanup, stage

# Weight of a unique word relative to a repeated one when selecting a page's main container.
_UNIQUE_TEXT_WEIGHT = 10
# A page counts as republished if the repeat coverage of its main container exceeds this fraction.
_REPUBLISHED_THRESHOLD = 0.8
_REMOVED_COUNT_COLUMNS = ["repeated_words", "marked_words"]
_EXTRACTED_SCHEMA = "text string, repeated_words bigint, marked_words bigint"


def extract_main_text(
    pages: DataFrame,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_tokens: int = 6,
    shard_bytes: int = 2**22,
    shard_pages: int = 512,
) -> DataFrame:
    """Return each row's id, URL and `text`: its content blocks in order, separated by blank lines.

    `repeated_words` counts words removed as repeats of at least `min_tokens` tokens (words and
    block boundaries). `marked_words` counts further words removed based on markup. Null or empty
    HTML yields an empty string. Pages without a host are grouped as one host. Duplicate rows each
    get a result, and pages with identical blocks are deduplicated for repeat detection, so they do
    not count as repeats of each other.

    A task holds about `shard_bytes` of HTML or `shard_pages` pages at once. Neither affects
    results: repeats are detected and containers classified across all pages of a host.
    """
    if min_tokens < 2 or shard_bytes < 1 or shard_pages < 1:
        raise PodiumError(
            "repeats need at least two tokens, and shards a positive size"
        )
    input_pages = pages.select(page_id, url, html).toDF("id", "url", "html")
    with eager_shuffle_cleanup(pages.sparkSession):
        shards = build_host_shards(input_pages, shard_bytes, shard_pages)
        block_groups = stage(
            _with_main_containers(compute_repeat_coverage(shards, min_tokens))
        )
        page_blocks = list_shard_pages(shards).join(
            stage(_select_content_blocks(block_groups)), "version", "left"
        )
        content_indices = coalesce("kept", array()).alias("kept")
        selections = stage(
            page_blocks.select(
                "shard", "page", content_indices, *_REMOVED_COUNT_COLUMNS
            ).fillna(0, _REMOVED_COUNT_COLUMNS)
        )
    schema = StructType(
        [
            *input_pages.drop("html").schema.toNullable(),
            *StructType.fromDDL(_EXTRACTED_SCHEMA),
        ]
    )
    texts = map_shards(shards.drop("version"), selections, _assemble_texts, schema)
    return texts.toDF(page_id, url, *texts.columns[2:])


def _has_any_flag(flags: int) -> Column:
    return col("marks").bitwiseAND(flags) > 0


def _with_main_containers(block_groups: DataFrame) -> DataFrame:
    """Add `in_main`, `beside_article` and `republished` based on each page's main container.

    The main container is selected by preferring prose over boilerplate, then main/article markup,
    then the most unique text across the host. Ties go to the first container on the page.
    """
    is_prose = ~_has_any_flag(FURNITURE | MOSTLY_LINKS)
    content_score = _UNIQUE_TEXT_WEIGHT * (col("words") - col("covered")) + col(
        "covered"
    )
    container_scores = block_groups.groupBy("host", "box").agg(
        F.sum(content_score * is_prose.cast("int")).alias("worth")
    )
    scored_groups = block_groups.join(
        broadcast_if_small(stage(container_scores)), ["host", "box"]
    )

    page_window = Window.partitionBy("version")
    sort_key = struct(
        ~is_prose, ~_has_any_flag(DECLARED_CONTENT), -col("worth"), array_min("blocks")
    )
    groups_with_main = scored_groups.withColumn(
        "main", min_by(struct("box", "marks"), sort_key).over(page_window)
    )
    in_main = col("box") == col("main.box")
    covered_words, total_words = (
        F.sum(when(in_main, col(name))).over(page_window)
        for name in ("covered", "words")
    )
    missing_flags = col("main.marks").bitwiseAND(bitwise_not("marks"))
    return groups_with_main.select(
        *block_groups.columns,
        in_main.alias("in_main"),
        (missing_flags.bitwiseAND(DECLARED_CONTENT) > 0).alias("beside_article"),
        (covered_words > _REPUBLISHED_THRESHOLD * total_words).alias("republished"),
    )


def _find_template_containers(block_groups: DataFrame) -> DataFrame:
    """Return the containers of each host whose text is mostly covered by repeats.

    Republished pages repeat their content too, so they are excluded unless the host has no others.
    """
    coverage_margin = 2 * col("covered") - col("words")
    hosts = block_groups.groupBy("host").agg(every("republished").alias("republished"))
    eligible_groups = block_groups.join(
        broadcast_if_small(stage(hosts)), ["host", "republished"]
    )
    containers = eligible_groups.groupBy("host", "box").agg(
        (F.sum(coverage_margin) > 0).alias("is_template")
    )
    return stage(containers.filter("is_template"))


def _select_content_blocks(block_groups: DataFrame) -> DataFrame:
    """Return the content block indices and removed word counts for each page version."""
    classified_groups = block_groups.join(
        broadcast_if_small(_find_template_containers(block_groups)),
        ["host", "box"],
        "left",
    )
    is_repeated = col("is_template").isNotNull() & ~col("in_main")
    is_link_list = _has_any_flag(MOSTLY_LINKS) & ~col("in_main")
    is_flagged = ~is_repeated & (
        _has_any_flag(FURNITURE) | col("beside_article") | is_link_list
    )
    content_indices = collect_list(when(~is_repeated & ~is_flagged, col("blocks")))
    return classified_groups.groupBy("version").agg(
        sort_array(F.flatten(content_indices)).alias("kept"),
        F.sum(when(is_repeated, col("words"))).alias("repeated_words"),
        F.sum(when(is_flagged, col("words"))).alias("marked_words"),
    )


def _assemble_texts(row: pa.Table, verdicts: pa.Table) -> pa.Table:
    shard, verdicts = Shard(row), verdicts.sort_by("page")
    block_indices, offsets = flatten(verdicts["kept"].combine_chunks())
    page_indices = offsets_to_row_indices(offsets)
    blocks = build_list_array(
        shard.texts.take(shard.offsets[page_indices] + block_indices),
        page_indices,
        len(verdicts),
    )
    return pa.table(
        {name: row[name][0].values for name in ("id", "url")}
        | {"text": pc.binary_join(blocks, "\n\n")}
        | {name: verdicts[name] for name in _REMOVED_COUNT_COLUMNS}
    )
