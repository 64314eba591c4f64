"""Exact BM25 top-k search over a sharded inverted index.

Shards are searched independently but scored with corpus-wide statistics, so merging the per-shard
top k results gives exactly the global top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from railpulse.folders import Folder, read_parquet
from railpulse.llm.batches import BroadcastModel, rebatch_by_text_size
from railpulse.llm.corpus import eager_shuffle_cleanup, text_or_empty
from railpulse.llm.wand import (
    SHARD_SCHEMA,
    MAX_DOCS_PER_SHARD,
    QueryBlock,
    Searcher,
    Shard,
)
from railpulse.scratch import create_scratch_folder, scratch_scope

TOP_K = 10
SHARD_TEXT_BYTES = 16 << 20
RESULT_SCHEMA = "query_id long, rank int, doc_id long, score double"

_HIT_SCHEMA = (
    "number long, query_id long, hits array<struct<loss: double, doc_id: long>>"
)


def build_search_index(
    docs: DataFrame, output_dir: str, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> SearchIndex:
    """Index each full `text` into an empty or new folder, one file per shard, without a shuffle.

    A null text is a document with no terms, and duplicate rows are separate documents.
    """
    folder = Folder(docs.sparkSession, output_dir)
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    _write_shards(docs, folder, shard_text_bytes)
    return SearchIndex(docs.sparkSession, folder.uri)


def _write_shards(docs: DataFrame, folder: Folder, text_bytes: int) -> None:
    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, text_bytes, MAX_DOCS_PER_SHARD):
            yield Shard.build(batch["doc_id"], batch["text"]).to_row()

    rows = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    writer = rows.mapInArrow(build_shards, SHARD_SCHEMA).write.mode("append")
    writer.options(maxRecordsPerFile=1, compression="zstd").parquet(folder.uri)


class SearchIndex:
    """A sharded inverted index stored in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._shards = read_parquet(spark, SHARD_SCHEMA, [folder])
        lengths = self._shards.select(posexplode("lengths").alias("number", "length"))
        totals = lengths.agg(count_if(col("number") == 0), count("*"), F.sum("length"))
        self.n_shards, self.n_documents, self.n_terms = totals.first()

    def search(
        self,
        queries: DataFrame,
        k: int = TOP_K,
        k1: float = 1.2,
        b: float = 0.75,
        block_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> DataFrame:
        """Return the top k (`query_id`, `rank`, `doc_id`, `score`) per query (`doc_id`, `text`).

        The full text is the query, and each term is weighted by its frequency in it. Only documents
        that share a term with the query are ranked, so a null or empty query returns no rows, as
        does an empty index. Ties are broken by ascending `doc_id`, nulls first. Duplicate queries
        each get their own results, and other columns are ignored.

        The queries are split into blocks of bounded size, and each block is broadcast for one pass
        over the index.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        results_folder = create_scratch_folder(self._spark, "hits")
        with scratch_scope(), eager_shuffle_cleanup(self._spark):
            for block_df in (
                self._query_blocks(queries, block_text_bytes) if self.n_terms else ()
            ):
                broadcast_block = BroadcastModel(
                    self._spark, self._with_statistics(block_df, k1, b)
                )
                self._top_k(broadcast_block, k).write.mode("append").parquet(
                    results_folder.uri
                )
                broadcast_block.release()
        return read_parquet(self._spark, RESULT_SCHEMA, [results_folder])

    def _query_blocks(self, queries: DataFrame, text_bytes: int) -> Iterator[DataFrame]:
        """Index the queries like documents, in as few shards as their size allows."""
        total_bytes = queries.agg(F.sum(octet_length("text"))).first()[0] or 0
        folder = create_scratch_folder(self._spark, "queries")
        repartitioned = queries.select("doc_id", "text").repartition(
            int(1.1 * total_bytes / text_bytes) + 1
        )
        _write_shards(repartitioned, folder, text_bytes)
        for name in folder.names():
            if name.startswith("part-"):
                block_df = read_parquet(self._spark, SHARD_SCHEMA, [folder / name])
                if not block_df.select(lit(0)).isEmpty():
                    yield block_df

    def _with_statistics(self, block_df: DataFrame, k1: float, b: float) -> QueryBlock:
        """Build a `QueryBlock`, computing each term's IDF from its global document frequency."""
        queries = Shard.from_row(block_df.toArrow().to_struct_array()[0])
        query_terms = block_df.select(explode("terms").alias("terms"))
        shard_terms = self._shards.select(inline(arrays_zip("terms", "holders")))
        by_term = shard_terms.join(
            broadcast(query_terms), "terms", "left_semi"
        ).groupBy("terms")
        term_stats = by_term.agg(F.sum("holders").alias("holders")).toArrow()
        doc_freqs = term_stats["holders"].take(
            pc.index_in(queries.terms, term_stats["terms"])
        )
        doc_freqs = doc_freqs.fill_null(0).to_numpy()
        idf = np.log1p((self.n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return QueryBlock(queries, idf, self.n_terms / self.n_documents, k1, b)

    def _top_k(self, queries: BroadcastModel[QueryBlock], k: int) -> DataFrame:
        """Merge per-shard hits in two stages, so no single group collects hits from every shard."""
        hits = self._shards.mapInArrow(
            partial(_search_shards, shared=queries, k=k), _HIT_SCHEMA
        )
        fan_in = math.isqrt(self.n_shards) + 1
        top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias(
            "hits"
        )
        salted = hits.withColumn("group", pmod(xxhash64("hits"), lit(fan_in)))
        merged = salted.groupBy("number", "query_id", "group").agg(top_hits)
        merged = merged.groupBy("number", "query_id").agg(top_hits)
        return merged.select("query_id", posexplode("hits")).selectExpr(
            "query_id", "pos + 1 AS rank", "col.doc_id", "-col.loss AS score"
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], shared: BroadcastModel[QueryBlock], k: int
) -> Iterator[pa.RecordBatch]:
    """Search a task's shards sequentially, carrying the score thresholds over between shards."""
    queries = shared.load()
    thresholds = np.ones(len(queries.ids))
    for batch in batches:
        for row in batch.to_struct_array():
            hits = pa.concat_arrays(
                Searcher(Shard.from_row(row), queries).search(k, thresholds)
            )
            columns = {
                "number": np.arange(len(hits)),
                "query_id": queries.ids,
                "hits": hits,
            }
            yield pa.record_batch(columns).filter(pc.greater(hits.value_lengths(), 0))
