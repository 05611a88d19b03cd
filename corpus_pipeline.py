"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the output of the previous one, and all but the last preserve the input schema. Null text is
treated as an empty string, and every stage accepts an empty DataFrame. ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackwatch.llm.corpus import read_table
from trackwatch.llm.decontamination import drop_contaminated
from trackwatch.llm.mixing import cycled_weights, mix_sources
from trackwatch.llm.quality import drop_low_quality
from trackwatch.llm.queries import SHARDS, quality_model
from trackwatch.llm.sharding import assign_shards, write_shards
from trackwatch.llm.simhash import drop_near_duplicates
from trackwatch.session import checkpoint, get_session, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if none are labelled."""
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with similar SimHash fingerprints, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to weights that cycle through 1, 2, 3. Upsampled documents keep their IDs."""
    return mix_sources(docs, cycled_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard`` and within-shard ``position`` to every row, including duplicates."""
    return assign_shards(docs, SHARDS, new_scratch_path(spark, "shard-map"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder, which gets a subfolder for each shard"
    )
    args = parser.parse_args(argv)
    write_shards(run(get_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
