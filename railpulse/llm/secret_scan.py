"""Finding credentials in texts with the help of a trigram index, in built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    call_function,
    col,
    concat,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from railpulse.llm import trigrams
from railpulse.llm.corpus import text_or_empty
from railpulse.operators.joins import with_join_hint
from railpulse.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A pattern that matches no empty text. A match counts if its `group` is long enough."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Assignments to a telling name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Credentials whose published formats begin with a fixed marker.
MARKER_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"(?<!\w)gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"(?<!\w)xox[abp]-[A-Za-z0-9-]{20,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
)
RULES = BASE_RULES + MARKER_RULES


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Per row of `docs`, its `doc_id` and `spans`: the `kind`, `start` and `end` of every secret.

    A rule's matches are leftmost and do not overlap; those of different rules may. Spans cover the
    whole match, count code points from 0, end exclusively, and are ordered by start and then by
    rule. A null or empty text has none. Repeated rows and null ids are scanned like any other,
    other columns are ignored, and no rows give no rows.

    A rule runs only on the candidates of its trigram query, or on all texts if it has no mandatory
    trigram. Pass a stored `trigrams.build_index(docs)` to try new rules without indexing again.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    queries = {rule: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    indexed = [rule for rule, query in queries.items() if query != trigrams.MATCH_ALL]
    if indexed:
        rows = _with_candidates(rows, [queries[rule] for rule in indexed], index)

    def verified(number: int, rule: SecretRule) -> Column:
        matches = col("text").rlike(rule.pattern)
        if rule in indexed:
            bits = col("candidates")[indexed.index(rule)].bitwiseAND(
                trigrams.posting_bit()
            )
            matches = when(bits != 0, matches)
        return when(matches, _match_spans(rule, number)).otherwise(array())

    found = sort_array(concat(*(verified(*numbered) for numbered in enumerate(rules))))
    return rows.select(
        "doc_id", transform(found, lambda s: s.dropFields("rule")).alias("spans")
    )


def _with_candidates(
    rows: DataFrame, queries: Sequence[trigrams.TrigramQuery], index: DataFrame | None
) -> DataFrame:
    if index is None:
        index = trigrams.build_index(
            rows, set().union(*(query.trigrams() for query in queries))
        )
    blocks = materialize(trigrams.find_candidate_blocks(index, queries), "candidates")
    # A row holds a word per query, so wide rows count several times against the broadcast limit.
    size = blocks.count() * (1 + len(queries) // 8)
    return rows.join(
        with_join_hint(blocks, size), trigrams.posting_block() == col("block"), "left"
    )


def _match_spans(rule: SecretRule, number: int) -> Column:
    """A match ends where the lengths of all gaps and matches up to it add up to."""

    def lengths(group: int) -> Column:
        matches = regexp_extract_all("text", lit(rule.pattern), group)
        return transform(matches, lambda match: length(match))

    steps = zip_with(
        split("text", rule.pattern), lengths(0), lambda gap, n: length(gap) + n
    )
    matches = arrays_zip(
        _prefix_sums(steps).alias("end"),
        lengths(0).alias("length"),
        lengths(rule.group).alias("tested"),
    )
    return transform(
        F.filter(matches, lambda match: match["tested"] >= rule.min_length),
        lambda match: struct(
            (match["end"] - match["length"]).alias("start"),
            lit(number).alias("rule"),
            match["end"].alias("end"),
            lit(rule.kind).alias("kind"),
        ),
    )


def _prefix_sums(numbers: Column) -> Column:
    """Prefix sums by doubling strides. Appending one sum at a time would take quadratic time."""

    def add_earlier(sums: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(sums, lambda own, at: own + zeroifnull(get(sums, at - stride)))

    powers = sequence(lit(0), log2(F.size(numbers)).cast("int"))
    return aggregate(powers, numbers, add_earlier)
