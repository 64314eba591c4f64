"""Small corpora that are made up for the tests, and plain ways to compute what operators return."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "block",
    "copies",
    "digest",
    "document",
    "epoch",
    "group_size",
    "ids",
    "kept",
    "length",
    "loser",
    "_loser",
    "lot",
    "n_tokens",
    "part",
    "row",
    "row_key",
    "Score",
    "set",
    "size",
    "spans",
    "spared",
    "tie",
    "_salt",
    "odd.name",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "12 345",
    "It's the dog's: we'll 'RE-do'' it!!",
    "e\u0301 é İstanbul ΟΔΟΣ ǅ ß ﬁ J\u030c \u212a",
    "no\u00a0break\u2003em\u0085next\x1cfile\u200bzero\x00nul",
    "漢字かな 😀😀 \U0010ffff ٣½",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w>",
    "a" * 301 + " " + "!" * 200 + " " + "ab" * 150,
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "etaoinshr"
) -> str:
    """Generate random text with a highly skewed word frequency distribution."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with unusual and very long texts, duplicates, and shared, negative or null ids."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 40) for _ in range(20)),
    ]
    rows = list(enumerate(texts))
    id_edge_cases = [
        (None, texts[-1]),
        (None, "no id"),
        (None, None),
        (20, "other text, same id"),
    ]
    return [
        *rows,
        *rows[-3:],
        rows[0],
        *id_edge_cases,
        (-70, texts[15]),
        (2**62, texts[16].upper()),
    ]


def table(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of (id, text[, lang[, source]]) plus columns that test name collisions."""
    df = spark.createDataFrame(table(rows)).repartition(num_partitions)
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def write_data_folder(
    folder: Path, rows: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    pq.write_table(table(rows), folder / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, folder / "labels.parquet")
    return str(folder)


def read_stored_rows(folder: Path, name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(folder / f"{name}.parquet").to_pylist()
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter[tuple]:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InArrow|InPandas", plan))


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWER))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(
    rows: list[tuple], width: int = 5, percent: int = 75
) -> Counter[tuple]:
    """Return (id, shingle count, component id, degree, kept) for each row by comparing all pairs."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    sets = [shingles(row[1], width) for row in rows]
    neighbors = [
        [
            j
            for j, b in enumerate(sets)
            if i != j and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]
    roots: dict[int, int] = {}
    for root in range(len(rows)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return Counter(
        (
            rows[node][0],
            len(sets[node]),
            rows[root][0],
            len(neighbors[node]),
            node == root,
        )
        for node, root in roots.items()
    )
