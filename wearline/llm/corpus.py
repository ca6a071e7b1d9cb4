"""Corpus table schemas and helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from wearline.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, selecting only the columns declared in ``SCHEMAS``."""
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(",")]
    return spark.read.parquet(table_path(data_dir, table_name)).select(*columns)


def limit_python_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless already configured.

    Spark's default is sized for narrow rows, so workers that read documents can exceed a small
    executor's memory. This does not affect results.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def to_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def document_key() -> Column:
    """Build a join and sort key for documents that handles null and non-unique ids.

    Keys sort by id, with nulls last. Only rows with the same id and text share a key.
    """
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A plain alias does not guarantee this: the optimizer may inline its expression into a lambda,
    where it is re-evaluated for every array element.
    """
    return F.transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once per row."""
    temp_col = unique_column_name(df, "record")
    # Use a generator so that filter pushdown cannot duplicate the expression.
    exploded_df = df.withColumn(temp_col, explode(array(struct_expr)))
    fields = exploded_df.schema[temp_col].dataType.names
    return exploded_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def apply_text_transform(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which may drop rows and modify ``text``, and return the original columns.

    The other columns are packed into a struct so that ``transform`` cannot overwrite them.
    """
    packed_df = documents.select(
        "doc_id", "text", struct("*").dropFields("text").alias("original")
    )
    columns = (
        col("text") if name == "text" else col("original")[name].alias(name)
        for name in documents.columns
    )
    return transform(packed_df).select(*columns)
