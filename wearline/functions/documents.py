"""Strict JSON parsing that treats values of the wrong type as null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    md5,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Variant types that can be cast to each SQL type.
_VARIANT_TYPE_PATTERNS = {
    "string": "^STRING",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "map<string, variant>": "^OBJECT",
}


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse the JSON object in ``json_col`` into ``document``. Duplicate keys keep the last value.

    Spark only accepts duplicate keys through a session config, which is enabled here if unset.
    """
    if df.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    return df.withColumn("document", parse_json_object(col(json_col)))


def parse_json_object(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one complete JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own digest as a sentinel. The text cannot contain that digest, so
    the sentinel is the second element only if nothing follows the object.
    """
    digest = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))
    is_valid = text.rlike(r"\A\s*\{") & (
        try_variant_get(wrapped, "$[1]", "string") == digest
    )
    return when(is_valid, try_variant_get(wrapped, "$[0]", "variant"))


def get_typed_field(document: Column, path: str, sql_type: str) -> Column:
    """Return the value at a dotted path, or null if it is missing, null or of the wrong type."""
    value = try_variant_get(document, f"$.{path}", "variant")
    type_matches = schema_of_variant(value).rlike(_VARIANT_TYPE_PATTERNS[sql_type])
    return when(type_matches, value.try_cast(sql_type))
