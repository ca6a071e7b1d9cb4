"""Detect licences by the digest of their canonical form.

Text is canonicalized by normalizing case and spelling and removing punctuation, whitespace, list
numbers, copyright lines and holder names. Its digest is then hash-joined to those of the known
licences. A licence is often only part of a document, so lines, paragraphs and paragraph windows
that end in a disclaimer are also looked up. Each segment must match in full, so a sentence that
merely mentions a licence does not match. Only built-in expressions are used, and text is never
shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    isnull,
    least,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from wearline.functions.literals import create_literal_df
from wearline.llm.corpus import evaluate_once, null_to_empty
from wearline.llm.license_digests import KNOWN_DIGESTS
from wearline.llm.license_texts import iter_known_licenses
from wearline.operators.joins import lookup_join
from wearline.session import materialize

# Equivalent spellings, based on the SPDX matching guidelines, with spaces removed.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
# (prefix, suffix) pairs around the copyright holder's name in short licences, with spaces removed.
_HOLDER_DELIMITERS = (
    ("neitherthenameof", "contributorsmaybeused"),
    ("softwareisprovidedby", "asisand"),
    ("innoeventshall", "beliable"),
)
_MAX_HOLDER_CHARS = 100
# Paragraph count of the longest of the short licences.
_MAX_RUN_PARAGRAPHS = 5
# Both patterns may follow comment markers. A copyright line is distinguished from wrapped licence
# text by a year, a copyright sign or being the first line.
_COPYRIGHT_LINE_PATTERN = r"(?:copyright\h*+(?:\(c\)|©|[\[<{]|\d{4})|(?<=\A\n)copyright\h|©|(?<=\()c\)\h*+\d{4})[^\n]*+"
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}[.)]|[a-z]\))(?=\h)"
_IGNORED_TEXT_PATTERN = (
    rf"\n[^\p{{L}}\p{{N}}©\n]*+(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})"
)


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``doc_id``, with the sorted ``licenses`` detected in it.

    ``text_license`` is the licence that matches the full text, if any, and ``text_sha256`` is the
    digest of the text's canonical form. A full-text match suppresses other matches, since embedded
    notices are that licence's own examples and boilerplate. ``catalogue`` has ``license_id`` and
    ``text``, with any number of variants per licence, and an optional ``digest`` used when the text
    is null. It replaces the built-in catalogue; use ``read_catalogue`` to extend that instead.

    Null and empty texts have no licence. Rows with the same id, including null, are reported as one
    document with the union of their licences.
    """
    if catalogue is None:
        catalogue = _load_builtin_catalogue(documents.sparkSession)
    lookup_df = materialize(_index_by_digest(catalogue))

    lines = col("lines")
    paragraphs = evaluate_once(
        array_remove(split(lines, "\n\n"), ""), _with_disclaimer_windows
    )
    segments = concat(array(lines), paragraphs, split(lines, "\n"))
    segments_df = (
        documents.select("doc_id", _normalize_lines(col("text")).alias("lines"))
        .withColumn("text_hash", xxhash64(lines))
        .select("*", posexplode_outer(array_distinct(segments)).alias("number", "unit"))
        .select(
            "doc_id",
            "text_hash",
            "number",
            sha2(_canonicalize_lines("unit"), 256).alias("digest"),
        )
    )
    is_full_text = col("number") == 0
    license_ids = when(isnull("text_license"), col("found")).otherwise(
        array("text_license")
    )
    return (
        lookup_join(segments_df, lookup_df, ["digest"], "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            collect_set("license_id").alias("found"),
            F.min(when(is_full_text, col("license_id"))).alias("text_license"),
            F.min(when(is_full_text, col("digest"))).alias("text_sha256"),
        )
        .withColumn("license_id", explode_outer(license_ids))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("license_id")).alias("licenses"),
            *(F.min(name).alias(name) for name in ("text_license", "text_sha256")),
        )
    )


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the built-in catalogue with a folder of full licence texts named by licence id.

    This matches the layout of the SPDX licence list's ``text`` folder. A ``.txt`` extension is
    stripped from the id, and an empty file matches nothing.
    """
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license_id"
    )
    texts_df = spark.read.text(folder, wholetext=True).select(
        license_id, col("value").alias("text")
    )
    return _load_builtin_catalogue(spark).unionByName(
        texts_df, allowMissingColumns=True
    )


def canonicalize_text(text: Column) -> Column:
    """Convert text to a canonical form in which all variants of a licence are equal."""
    return _canonicalize_lines(_normalize_lines(text))


def _load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    texts_df = create_literal_df(
        spark, iter_known_licenses(), "license_id string, text string"
    )
    digests_df = create_literal_df(
        spark, KNOWN_DIGESTS, "license_id string, digest string"
    )
    return texts_df.unionByName(digests_df, allowMissingColumns=True)


def _index_by_digest(catalogue: DataFrame) -> DataFrame:
    digest = sha2(nullif(canonicalize_text(col("text")), lit("")), 256)
    if "digest" in catalogue.columns:
        digest = coalesce(digest, "digest")
    lookup_df = catalogue.groupBy(digest.alias("digest")).agg(
        F.min("license_id").alias("license_id")
    )
    return lookup_df.dropna()


def _with_disclaimer_windows(paragraphs: Column) -> Column:
    """Append the short windows of consecutive paragraphs whose last paragraph contains "liable"."""

    def build_windows(end: Column) -> Column:
        lengths = sequence(lit(1), least(end, lit(_MAX_RUN_PARAGRAPHS)))
        return transform(
            lengths, lambda n: concat_ws("", F.slice(paragraphs, end - n + 1, n))
        )

    end_positions = transform(
        paragraphs, lambda text, i: when(text.contains("liable"), i + 1)
    )
    windows = flatten(transform(array_compact(end_positions), build_windows))
    return concat(paragraphs, windows)


def _normalize_lines(text: Column) -> Column:
    """Lowercase text and keep only the letters, digits and newlines relevant to matching."""
    lowercased = concat(lit("\n"), lower(null_to_empty(text)))
    cleaned = replace(
        regexp_replace(lowercased, _IGNORED_TEXT_PATTERN, "\n"), lit("&"), lit("and")
    )
    return btrim(regexp_replace(cleaned, r"[^\p{L}\p{N}\n]++", ""), lit("\n"))


def _canonicalize_lines(normalized_lines: Column | str) -> Column:
    """Concatenate the lines, strip the copyright holder's name and normalize spelling."""
    canonical = _strip_copyright_holder(replace(normalized_lines, lit("\n")))
    for variant, replacement in _SPELLING_VARIANTS.items():
        canonical = replace(canonical, lit(variant), lit(replacement))
    return canonical


def _strip_copyright_holder(text: Column) -> Column:
    stripped = text
    for prefix, suffix in _HOLDER_DELIMITERS:
        pattern = f"{prefix}.{{1,{_MAX_HOLDER_CHARS}}}?{suffix}"
        stripped = regexp_replace(stripped, pattern, prefix + suffix)
    # All these licences disclaim liability, so this cheap check skips the regexes for other texts.
    return when(text.contains("beliable"), stripped).otherwise(text)
