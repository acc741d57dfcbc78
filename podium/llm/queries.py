"""Queries that run the corpus operators with production settings on `{name}.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from podium.llm import archive_reader, chat, mixing
from podium.llm.archive_writer import PAGE_ID_HEADER, write_packages
from podium.llm.decontamination import find_contamination
from podium.llm.exact_dedup import find_exact_duplicate_groups
from podium.llm.language_model import score_documents
from podium.llm.main_text import extract_main_text
from podium.llm.quality import QualityModel, train_quality_model
from podium.llm.sharding import assign_shards
from podium.llm.simhash import find_near_duplicate_groups
from podium.queries import table
from podium.session import scratch_location, stage

NUM_SHARDS = 40
QUALITY_THRESHOLD = 0.7
SIMHASH_OPTIONS = {"shingle_words": 3, "radius": 2}
CONTAMINATION_OPTIONS = {"window": 13, "max_words_per_hit": 20}


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard evenly by row count. Identical texts share a ring position, and usually a shard."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata = table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded = assign_shards(stage(metadata), NUM_SHARDS, key="text_crc32")
    return sharded.select(
        *metadata.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    return score_documents(
        table(spark, data_dir, "documents"), held_out=_is_held_out(folds=7)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        table(spark, data_dir, "documents"), **SIMHASH_OPTIONS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group."""
    return find_exact_duplicate_groups(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched items."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, **CONTAMINATION_OPTIONS).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and count the removed words by reason."""
    extracted = extract_main_text(table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "repeated_words", "marked_words"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = table(spark, data_dir, "documents")
    score = fit_quality_classifier(docs, table(spark, data_dir, "labels")).score(docs)
    scored = docs.select(
        "doc_id", _is_held_out(folds=4).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = build_mix_plan(table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read the packages back and return each record's metadata."""
    manifest = write_packages(
        table(spark, data_dir, "pages"), scratch_location(spark, "archive")
    )
    records = archive_reader.read_records(archive_reader.read_index(manifest))
    page_id = col("headers")[PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id")
    payload_cols = [
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    ]
    own = struct(page_id, "record_type")
    inherited = struct(page_id, *payload_cols)
    original_id = when(col("own.record_type") == "revisit", col("inherited.page_id"))
    return archive_reader.resolve_revisits(records, own, inherited).select(
        "own.page_id",
        "inherited.payload_bytes",
        "inherited.payload_digest",
        "own.record_type",
        original_id.alias("refers_to"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    SHA-256 has no partial aggregation, so each conversation's pages are collected into one value.
    """
    parsed = chat.format_conversations(turns).withColumn(
        "turns", chat.parse_turns("text")
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    page = struct(
        "page",
        array_join(lines, "").alias("turns"),
        chat.extract_loss_text("segments").alias("loss"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(page)).alias("pages"),
        F.sum(length("text")).alias("formatted_chars"),
        *chat.validation_aggregates(),
    )
    loss_text = array_join("pages.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("pages.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
        "complete",
    )


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on three of four label folds."""
    return train_quality_model(docs, labels.filter(~_is_held_out(folds=4)))


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus in up to two epochs, cycling source weights 3, 1, 2."""
    weights = (3, 1, 2)
    quality = mixing.prose_weight()
    return mixing.plan_mix(
        docs, weights, budget_ratio=1.5, max_epochs=2, quality=quality
    )


def _is_held_out(folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
