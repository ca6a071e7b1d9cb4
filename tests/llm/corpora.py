"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "\n\n\n",
    "word",
    "Two  WORDS ",
    "Straße ÉCOLE İstanbul ǅ K",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}or\x85here\x1cor\x00there",
    "日本語のテキスト 🙂🙂 e\N{COMBINING ACUTE ACCENT} ½ ٣",
    "it's they'LL 'tis ''s <|endoftext|> 3.14 a&b |#| $5",
    "again again again again again",
    "crlf\r\ncrlf\r\ncrlf\nlast\r\n",
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with three partitions from row tuples."""
    arrow_types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [
        (name, arrow_types[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(fields))
    ).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def sort_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def read_sorted_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` and return its rows sorted by the first column."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, about a third of which are English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.33:
            return rng.choice(["the", "of", "and", "to", "with", "that"])
        return "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 9)))

    return " ".join(generate_word() for _ in range(n_words))
