"""Build packed training sequences from raw documents: filter, remove boilerplate, deduplicate, decontaminate, pack.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
All stages except the last preserve their input columns. Null or empty texts fail the quality rules, and duplicate
rows are reduced to one; see each operator's docstring for how it handles edge cases.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wardlight.llm import (
    boilerplate,
    decontamination,
    near_duplicates,
    packing,
    quality_rules,
)
from wardlight.llm.documents import read_corpus_table
from wardlight.session import build_session
from wardlight.sources.scratch import IterationCheckpoint, temporary_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked host."""
    return quality_rules.drop_low_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear on many sites."""
    return boilerplate.strip_boilerplate(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum, and its position in a 2048-token sequence."""
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(docs).withColumn("ids_crc32", crc32("token_ids"))
    )
    return packed_df.select(*packed_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        with temporary_tables(spark):
            docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.tables)).write.parquet(
        args.target
    )


if __name__ == "__main__":
    main()
