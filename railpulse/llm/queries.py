"""Queries that run each corpus operator on a full table in a data folder, with default settings.

The folder contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality) and `pages`
(page_id, url), each as `<name>.parquet`. Results contain digests instead of texts and token lists,
so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from railpulse.llm import bpe
from railpulse.llm.corpus import in_fold, read_table, text_or_empty
from railpulse.llm.exact_dedup import find_copies
from railpulse.llm.jaccard import find_near_copies
from railpulse.llm.language import identify_languages, train_language_model
from railpulse.llm.mixing import mix_sources
from railpulse.llm.quality import score_quality, train_quality_model
from railpulse.llm.search import build_search_index
from railpulse.llm.secret_scan import BASE_RULES, scan_secrets
from railpulse.llm.token_shards import write_token_shards
from railpulse.llm.url_filter import SiteRule, classify_urls
from railpulse.scratch import create_scratch_folder

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, and the site rule or terms that matched."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, SITE_RULES).drop("url")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, and read back each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    stored_docs = write_token_shards(
        docs, create_scratch_folder(spark, "tokens").uri
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, bpe.BpeCodec()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, folds=3)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return find_near_copies(read_table(spark, data_dir, "documents")).drop("row_key")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling schedule for a corpus-sized mixture with more balanced sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's retained duplicate, duplicate group size and text digest."""
    docs = read_table(spark, data_dir, "documents")
    return find_copies(docs, carry={"text_sha256": sha2(text_or_empty(), 256)})


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches in the corpus for each document whose id is divisible by 100."""
    docs = read_table(spark, data_dir, "documents")
    index = build_search_index(docs, create_scratch_folder(spark, "index").uri)
    return index.search(docs.filter(col("doc_id") % 100 == 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, folds=5)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
