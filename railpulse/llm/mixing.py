"""Temperature-based source mixing, implemented as block shuffling under a token budget.

A source's weight is its share of all tokens raised to an exponent, then normalised: 1 keeps the
original distribution and 0 weights all sources equally. Each source fills its share of the token
budget by iterating over its documents in epochs. Documents are hashed into small blocks, and each
epoch reads the blocks in a new random order, so no task ever sorts an entire source.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    split,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from railpulse.llm.corpus import row_key, stores_result, text_or_empty
from railpulse.operators.crowded import SkewAwareLookup
from railpulse.operators.ordered import running_count
from railpulse.scratch import materialize

DOCS_PER_BLOCK = 64
# The default target entropy is this fraction of the way from the corpus entropy to the maximum.
DEFAULT_BALANCING_FACTOR = 0.75

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixTarget:
    """Target `entropy` of the weights in bits, maximum epochs per source, and token budget.

    `max_epochs` takes precedence over `entropy`. The budget defaults to the corpus's token count.
    """

    entropy: float | None = None
    max_epochs: float = 4.0
    tokens: int | None = None


class SourceShares:
    """Histogram of source sizes. A corpus of T tokens has at most sqrt(2 T) entries."""

    def __init__(self, tokens: np.ndarray, sources: np.ndarray):
        self.tokens = tokens.astype(float)
        self.sources = sources
        self.total = float(self.tokens @ sources)

    def scale(self, exponent: float) -> float:
        """Return the normalising constant that converts `tokens ** exponent` to a weight."""
        return float(self.tokens**exponent @ self.sources)

    def entropy(self, exponent: float) -> float:
        weights = self.tokens**exponent / self.scale(exponent)
        return float(-(weights * np.log2(weights)) @ self.sources)

    def epochs(self, exponent: float, budget: float) -> float:
        """Return the number of epochs over the smallest source, which is repeated most."""
        return budget * self.tokens.min() ** (exponent - 1) / self.scale(exponent)

    def exponent_for(self, target: MixTarget) -> float:
        """Return the exponent for the target entropy, increased if `max_epochs` requires it."""
        budget = self.total if target.tokens is None else target.tokens
        if budget > target.max_epochs * self.total:
            raise ValueError(
                f"{budget:.0f} tokens need more than {target.max_epochs} epochs"
            )
        corpus_entropy, entropy = self.entropy(1), target.entropy
        if entropy is None:
            entropy = corpus_entropy + DEFAULT_BALANCING_FACTOR * (
                self.entropy(0) - corpus_entropy
            )
        return _find_min_exponent(
            lambda x: self.entropy(x) <= entropy
            and self.epochs(x, budget) <= target.max_epochs
        )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def word_count() -> Column:
    return size(array_remove(split(text_or_empty(), r"\s"), ""))


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling schedule: each sample's `doc_id`, `source` and the columns below.

    `n_tokens` is the value of `tokens`, by default the word count. `epoch` is zero-based,
    `token_offset` is the number of tokens already sampled from the source, and `position` is that
    offset as a fraction of the source's budget, so sorting by it interleaves the sources. `weight`
    is the source weight and `exponent` is the mixing exponent. Other input columns are ignored,
    and no text is shuffled.

    Each source is within half a document of its budget, and its documents' sample counts differ by
    at most one. Null is treated as a regular source, and duplicate rows are separate documents.
    Documents with no tokens are sampled with their block, but a source with no tokens has no
    weight, and a corpus with none returns no rows. The result does not depend on the partitioning.
    """
    sizes = materialize(
        _with_token_counts(docs, struct("doc_id", "source"), tokens, seed), "sizes"
    )
    return _sample_rows(sizes, sizes, target, seed).selectExpr(
        "document.*",
        "n_tokens",
        "epoch",
        "token_offset",
        "token_offset / budget AS position",
        "weight",
        "exponent",
    )


def resample_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row with all its columns, once for every time `mix_sources` samples it."""
    rows = _with_token_counts(docs, struct("*"), tokens, seed)
    sizes = materialize(rows.drop("document"), "sizes")
    return _sample_rows(rows, sizes, target, seed).select("document.*")


def _with_token_counts(
    docs: DataFrame, document: Column, tokens: Column | None, seed: int
) -> DataFrame:
    n_tokens = greatest(
        (word_count() if tokens is None else tokens).cast("long"), lit(0)
    )
    return docs.select(
        document.alias("document"),
        to_json(array("source")).alias("source"),
        xxhash64(lit(seed), row_key()).alias("lot"),
        n_tokens.alias("n_tokens"),
    )


def _sample_rows(
    rows: DataFrame, sizes: DataFrame, target: MixTarget, seed: int
) -> DataFrame:
    """Build a plan from the materialized `sizes`, then emit each row per sample of its block."""
    plan = SkewAwareLookup(_source_plan(sizes, target), ["source"], sizes)
    block = pmod("lot", "blocks")
    schedule = _block_turns(
        plan.join(sizes, spread_by="lot").withColumn("block", block), seed
    )
    block_window = Window.partitionBy("source", "block").orderBy("lot", "n_tokens")
    offset_in_block = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_blocks = plan.join(rows, spread_by="lot").withColumn("block", block)
    sampled = with_blocks.withColumn("in_block", zeroifnull(offset_in_block)).join(
        schedule, ["source", "block"]
    )
    sampled = sampled.withColumn("token_offset", col("block_offset") + col("in_block"))
    return sampled.filter("token_offset + n_tokens / 2 < budget")


@stores_result
def _source_plan(sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Return `exponent`, `weight`, `budget`, `epochs` and `blocks` per `source` with tokens."""
    sources = sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"),
        ceil(count("*") / DOCS_PER_BLOCK).alias("blocks"),
    )
    sources = materialize(sources.filter("tokens > 0"), "sources")
    histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    shares = SourceShares(histogram["tokens"].to_numpy(), histogram["count"].to_numpy())
    exponent = shares.exponent_for(target) if shares.total else 1.0
    weight = F.pow("tokens", exponent) / shares.scale(exponent)
    budget = weight * (shares.total if target.tokens is None else target.tokens)
    return sources.select(
        "source",
        "blocks",
        lit(exponent).alias("exponent"),
        weight.alias("weight"),
        budget.alias("budget"),
        ceil(budget / col("tokens")).cast("int").alias("epochs"),
    ).filter("epochs > 0")


@stores_result
def _block_turns(placed: DataFrame, seed: int) -> DataFrame:
    """Return the token offset of each (`block`, `epoch`) that starts within its source's budget."""
    blocks = placed.groupBy("source", "block", "budget", "epochs")
    block_epochs = blocks.agg(F.sum("n_tokens").alias("tokens")).withColumn(
        "epoch", explode(sequence(lit(0), col("epochs") - 1))
    )
    sort_hash = xxhash64(lit(seed), "source", "epoch", "block").alias("chance")
    block_epochs = block_epochs.withColumn("turn", struct(sort_hash, "block"))
    range_bucket = shiftright("turn.chance", 52)
    running_totals = running_count(
        block_epochs, ["source", "epoch"], "turn", block=range_bucket, weight="tokens"
    )
    offset = expr("epoch * count_all + count_up_to - tokens")
    within_budget = running_totals.filter(offset < col("budget"))
    return within_budget.select(
        "source", "block", "epoch", offset.alias("block_offset")
    )
