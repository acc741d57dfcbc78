"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

`DATA_DIR` contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Each stage reads
the previous stage's output and passes all of its columns through unchanged. Null text is treated
as empty, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from podium.llm import queries
from podium.llm.decontamination import drop_contaminated
from podium.llm.mixing import apply_mix
from podium.llm.quality import drop_low_quality
from podium.llm.sharding import assign_shards
from podium.llm.simhash import drop_near_duplicates
from podium.queries import table
from podium.session import build_session, eager_shuffle_cleanup, stage
from podium.sources.tables import require_no_overlap, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`."""
    model = queries.fit_quality_classifier(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model, queries.QUALITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs, **queries.SIMHASH_OPTIONS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(
        docs, table(spark, sf_dir, "benchmark"), **queries.CONTAMINATION_OPTIONS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to reach the target source mix."""
    return apply_mix(docs, queries.build_mix_plan(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `shard` and `slot` columns. Each repeated row gets its own slot."""
    return assign_shards(docs, queries.NUM_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in shared storage."""
    docs = table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        transformed = transform(spark, docs, sf_dir)
        with eager_shuffle_cleanup(spark):
            docs = stage(transformed)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    require_no_overlap(spark, args.output, args.data_dir)
    write_table(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
