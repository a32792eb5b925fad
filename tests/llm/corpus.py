"""Small test corpora. All texts and addresses are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Names that collide with operators' internal or output columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row lines dropped key size range slot words pairs pieces chunks rank recipe lot turn end n "
    "tokens outcome fingerprint kept n_tokens epoch address _salt _carried_3 a.b"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 500) -> str:
    rng = random.Random(seed)
    words = (f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))
    return "".join(
        word + rng.choice("        \n.").replace(".", ". ") for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two  WORDS",
    "É é İ K no break \x1c \x85   \x00 👩‍🔬 漢字 END end",
    "x" * 70_000,
    "again and " * 6_000,
    generate_text(0, 20_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts with unique IDs, plus a duplicate row, a reused ID and null IDs."""
    duplicate = (100, generate_text(1, 40))
    id_edge_cases = [
        duplicate,
        duplicate,
        (100, generate_text(2, 40)),
        (None, generate_text(3, 40)),
        (None, None),
        (-7, "one"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *id_edge_cases]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples and add `CLASHING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return spark.createDataFrame(table).select(
        "*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS)
    )


def collect_records(df: DataFrame, *output_cols: str) -> list[dict]:
    """Collect rows as dicts, asserting that clashing columns not in `output_cols` are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CLASHING_COLUMNS
        if name not in output_cols
    )
    return rows


def count_by_columns(rows: list[dict], *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def null_first(doc_id: int | None) -> float:
    return float("-inf") if doc_id is None else doc_id


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
