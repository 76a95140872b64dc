"""Small test corpora. All texts, addresses and numbers in this directory are synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb

from stockferry.schemas import INTEGER, TEXT, columns
from tests.support import create_df

DOCUMENT_SCHEMA = columns(
    doc_id=INTEGER, text=TEXT, lang=TEXT, source=TEXT, n_chars=INTEGER
)
ITEM_SCHEMA = columns(item_id=INTEGER, text=TEXT)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "two words",
        "\x00 \x1f a\x85b\xa0c",
        "ÉCRU écru 🎁 漢字",
        "a\n\na\na \n",
    ),
    "w" * 200_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "count",
        "kept",
        "spans",
        "start",
        "length",
        "offset",
        "node",
        "segment",
        "rewritten",
        "led",
    ),
    *(
        "host",
        "lines",
        "address",
        "size",
        "payload",
        "block",
        "score",
        "draw",
        "n_words",
        "a.b",
    ),
)


def generate_text(seed, num_words):
    """Generate `num_words` random words that are effectively unique to `seed`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
        for _ in range(num_words)
    )


def add_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame with conflicting column names from tuples of the leading document columns."""
    return add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, list(rows)).repartition(3)
    )


def make_edge_case_rows(first_id=9000):
    """Return a row for each edge-case text, plus a duplicate row and a row with a null id."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [*rows, rows[3], (None, "nobody's text")]


def run_duckdb_query(sql, data_dir=None, **tables):
    """Run `sql` in DuckDB over the Parquet tables in `data_dir` or the given DataFrames and return a row multiset."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet") if data_dir else ():
        connection.read_parquet(str(file)).create_view(file.stem)
    for name, df in tables.items():
        connection.register(name, df.drop(*CONFLICTING_COLUMN_NAMES).toArrow())
    return Counter(connection.sql(sql).fetchall())
