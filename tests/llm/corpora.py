"""Small test corpora. All text is synthetic."""

import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES_BY_LANG = {
    "aa": ["ka", "ta", "na", "mi", "ro", "su"],
    "bb": ["sch", "ber", "ung", "ein", "ö", "tz"],
    "cc": ["é", "eau", "oi", "que", "ç", "ll"],
    "dd": ["да", "ни", "ко", "ст", "ый", "ж"],
}
# Column names that the operators use internally.
INTERNAL_COLUMNS = [
    "key",
    "record",
    "bucket",
    "start",
    "size",
    "count",
    "node",
    "rank",
    "label",
    "weight",
    "queries",
]


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            f"set TOKENIZER_DIR to the folder that holds {name} to run this test"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANG[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and a duplicate ID."""
    rng = random.Random(7)
    duplicate_row = (9005, random_text(rng, 30), "aa", "web")
    return [
        (9000, None, "aa", "web"),
        (9001, "", None, None),
        (9002, " \t\n", "bb", "web"),
        (9003, "12 + 34 = 46", "aa", "books"),
        (9004, random_text(rng, 60_000, "bb"), "bb", None),
        duplicate_row,
        duplicate_row,
        (9006, random_text(rng, 20, "cc"), "cc", "web"),
        (9006, random_text(rng, 25, "dd"), "dd", "books"),
        (None, random_text(rng, 15), "aa", "web"),
        (None, None, None, None),
        (-(2**63), "İ\u00a0ǅ \U0001f600\x00 e\u0301", "aa", "\U0001f600"),
        (2**63 - 1, "ka" * 20_000, "aa", "\uffff"),
    ]


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame. Rows may omit the language and source."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
        )
    )


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that collide with internal column names and ``extra_columns``, plus an unorderable map column."""
    conflicting_df = docs.withColumns(
        {name: lit("mine") for name in [*INTERNAL_COLUMNS, *extra_columns]}
    )
    return conflicting_df.withColumn("tags", create_map(lit("kind"), lit(1)))


def conflicting_columns_preserved(rows: list) -> bool:
    return all(
        row[name] == "mine" and row.tags == {"kind": 1}
        for row in rows
        for name in INTERNAL_COLUMNS
    )


def brute_force_clusters(ids: list, is_linked) -> list[tuple]:
    """Return ``(id, minimum reachable id, degree)`` for each row by evaluating ``is_linked`` on all row pairs."""
    neighbors = [
        [b for b in range(len(ids)) if a != b and is_linked(a, b)]
        for a in range(len(ids))
    ]
    assignments = []
    for start in range(len(ids)):
        visited, frontier = {start}, [start]
        while frontier:
            unvisited = set(neighbors[frontier.pop()]) - visited
            visited |= unvisited
            frontier += unvisited
        min_id = min(
            (ids[row] for row in visited if ids[row] is not None), default=None
        )
        assignments.append((ids[start], min_id, len(neighbors[start])))
    return assignments


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
