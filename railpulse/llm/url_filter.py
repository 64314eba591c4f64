"""Classify URLs by site rules, falling back to a weighted term blocklist."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from railpulse.llm.batches import map_texts

# A single match on any of these terms flags a URL as adult content, gambling, drug spam or piracy.
STRICT_TERMS = (
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
# Weights for ambiguous terms that also appear in legitimate URLs.
SOFT_TERMS = {
    "ads": 0.5,
    "adult": 0.7,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "bonus": 0.4,
    "cams": 0.6,
    "cheap": 0.4,
    "click": 0.4,
    "crack": 0.5,
    "dating": 0.5,
    "escort": 0.7,
    "free": 0.3,
    "gambling": 0.7,
    "hot": 0.3,
    "jackpot": 0.7,
    "loans": 0.5,
    "lottery": 0.6,
    "nude": 0.7,
    "payday": 0.6,
    "pharmacy": 0.6,
    "pills": 0.7,
    "poker": 0.7,
    "prize": 0.5,
    "sex": 0.7,
    "slots": 0.7,
    "spam": 0.7,
    "torrent": 0.7,
    "track": 0.5,
    "tracker": 0.5,
    "win": 0.5,
}

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
_HITS_ARROW_TYPE = pa.struct(
    {
        "strict_hits": pa.int32(),
        "soft_hits": pa.int32(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
        "rejected": pa.bool_(),
    }
)
_HITS_SCHEMA = "strict_hits int, soft_hits int, soft_weight double, terms array<string>, rejected boolean"


class SiteRule(NamedTuple):
    """An allow or block `verdict` for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


class TermBlocklist:
    """Rejects URLs with any strict term, or enough distinct soft terms by count and weight."""

    def __init__(
        self,
        strict: Collection[str] = STRICT_TERMS,
        soft: Mapping[str, float] = SOFT_TERMS,
        min_soft_terms: int = 2,
        min_soft_weight: float = 1.0,
    ):
        self.strict = {term.lower() for term in strict}
        self.soft = {term.lower(): weight for term, weight in soft.items()}
        self.min_soft_terms = min_soft_terms
        self.min_soft_weight = min_soft_weight
        self._automaton = ahocorasick.Automaton()
        for term in (*self.strict, *self.soft):
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def count_terms(self, url: str) -> Counter[str]:
        """Count each term's matches in the decoded URL, ignoring those adjacent to a letter."""
        text = f" {unquote(url).lower()} "
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        return Counter(
            term
            for end_index, term in matches
            if not text[end_index - len(term)].isalpha()
            and not text[end_index + 1].isalpha()
        )

    def weigh(self, urls: pa.Array) -> pa.StructArray:
        return pa.array(
            [self._hits(self.count_terms(url)) for url in urls.to_pylist()],
            _HITS_ARROW_TYPE,
        )

    def _hits(self, counts: Counter[str]) -> tuple:
        strict_hits = sum(
            count for term, count in counts.items() if term in self.strict
        )
        weights = [self.soft[term] for term in counts if term in self.soft]
        soft_weight = round(sum(weights, 0.0), 9)
        meets_thresholds = (
            len(weights) >= self.min_soft_terms and soft_weight >= self.min_soft_weight
        )
        return (
            strict_hits,
            len(weights),
            soft_weight,
            sorted(counts),
            strict_hits > 0 or meets_thresholds,
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    blocklist: TermBlocklist | None = None,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and blocklist match columns for each `url`.

    The longest matching rule sets the verdict, with block taking precedence over allow on ties.
    If no rule matches, the blocklist is used. The match columns are `strict_hits`, `soft_hits`
    (distinct terms), `soft_weight` and `terms`. A URL that is null or has no `://` gets an empty
    host and path. All rows are kept, including duplicates, and existing columns with these names
    are overwritten.
    """
    url = coalesce(col("url"), lit(""))
    host = regexp_extract(url, _URL_PARTS_PATTERN, 1)
    path = regexp_extract(url, _URL_PARTS_PATTERN, 2)
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    hits = map_texts(
        pages.sparkSession, url, (blocklist or TermBlocklist()).weigh, _HITS_SCHEMA
    )
    rule = _longest_matching_rule(rules)
    blocklist_verdict = when(hits["rejected"], "block").otherwise("allow")
    return pages.withColumns({"host": host, "path": path}).withColumns(
        {
            "rule": rule["name"],
            "verdict": coalesce(rule["verdict"], blocklist_verdict),
            **{
                name: hits[name]
                for name in ("strict_hits", "soft_hits", "soft_weight", "terms")
            },
        }
    )


def _longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    rule_matches = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block")
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
