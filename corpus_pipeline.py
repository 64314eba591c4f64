"""Pipeline from raw documents to training tokens: filter, exact and near dedup, mix, and tokenize.

Every stage takes the Spark session, the previous stage's output, and the data directory. All but the
last preserve their input columns, including extra ones. Null text is treated as empty, a null id or
source is treated as a regular value, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from railpulse.llm import bpe
from railpulse.llm.corpus import read_table, stores_result
from railpulse.llm.exact_dedup import drop_exact_duplicates
from railpulse.llm.jaccard import drop_near_duplicates
from railpulse.llm.mixing import resample_sources
from railpulse.llm.quality import drop_low_quality, train_quality_model
from railpulse.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the `labels` table.

    If none of the documents are labeled, all are kept.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (0.75 Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources at the same total size: downsample large ones and upsample small ones."""
    return resample_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token `ids`, token count and decoded-text hash for each row, including duplicates."""
    encoded = bpe.round_trip(
        docs.select("doc_id", "lang", "source", "text"), bpe.BpeCodec()
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _stage_result(docs, stage, sf_dir)
    return docs


@stores_result
def _stage_result(
    docs: DataFrame, stage: Callable[..., DataFrame], sf_dir: str
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
