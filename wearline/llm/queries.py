"""Report queries that run each operator on a full table in a data directory.

The operators return texts, token IDs and spans. Large outputs are summarized as counts and SHA-256
digests, which keeps reports compact and comparable across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wearline.llm.bpe import encode_documents, with_decoded_bytes
from wearline.llm.corpus import null_to_empty, read_corpus_table
from wearline.llm.decontamination import with_contamination
from wearline.llm.html_extraction import with_main_text
from wearline.llm.license_scan import scan_licenses
from wearline.llm.line_dedup import remove_repeated_lines
from wearline.llm.quality_classifier import (
    is_held_out,
    train_classifier,
    with_quality_score,
)
from wearline.llm.quality_rules import Rule, evaluate_quality_rules, with_quality_rules
from wearline.llm.secret_scan import DETECTORS, find_secrets
from wearline.llm.simhash import find_near_duplicate_groups
from wearline.llm.url_filter import UrlRule, classify_urls
from wearline.llm.vocabulary import read_ranks

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Pages with a high symbol ratio or low lexical diversity lower their host's reputation.
PAGE_RULES = (
    Rule("symbols", "n_symbols", per="n_words", maximum=0.1),
    Rule("variety", "n_distinct_words", per="n_words", minimum=0.15),
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or consist mostly of repeated phrases.
    """
    evaluated = with_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit(["word_count", "repeated_phrases"])
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded bytes."""
    ranks = read_ranks(ranks_file)
    encoded = encode_documents(read_corpus_table(spark, data_dir, "documents"), ranks)
    return with_decoded_bytes(encoded, ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = with_quality_score(documents, train_classifier(documents, train_labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which items match."""
    documents = read_corpus_table(spark, data_dir, "documents")
    annotated = with_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return annotated.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(col("hit_spans"), "start", "end").alias("hit_spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen three-line passages removed."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    spans = _format_spans(col("removed_spans"), "start", "end").alias("removed_spans")
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed_lines", spans)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and by verdict.

    ``base_sha256`` covers spans from detectors marked ``certain``, which ownership does not affect.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    base_kinds = [detector.kind for detector in DETECTORS if detector.certain]
    detector_order = array_position(
        lit([detector.kind for detector in DETECTORS]), col("kind")
    )
    span = struct("start", detector_order.alias("listed"), "kind", "end", "verdict")
    findings = find_secrets(documents).filter("reported")
    spans_by_document = findings.groupBy("doc_id").agg(
        sort_array(collect_set(span)).alias("found")
    )
    all_spans = coalesce("found", array())

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter(all_spans, lambda span: span[field].isin(*values))

    def serialize(spans: Column) -> Column:
        return _format_spans(spans, "kind", "start", "end")

    return documents.join(spans_by_document, "doc_id", "left").select(
        "doc_id",
        *(
            size(filter_spans("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize(filter_spans("kind", *base_kinds)), 256).alias("base_sha256"),
        serialize(all_spans).alias("spans"),
        size(filter_spans("verdict", "live")).cast("long").alias("n_live"),
        size(filter_spans("verdict", "example")).cast("long").alias("n_examples"),
        serialize(filter_spans("verdict", "live")).alias("live_spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses matching each document's full text or one of its paragraphs or lines."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "text_license",
        "text_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to host reputation.

    A host's reputation is based on whether the text of its pages passes ``PAGE_RULES``.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    visible_text = regexp_replace(null_to_empty("html"), r"<[^<>]*+>|&#?\w++;", " ")
    is_bad = when(
        col("html") != "", ~evaluate_quality_rules(visible_text, PAGE_RULES)["kept"]
    )
    classified = classify_urls(
        pages, pages.select("url", is_bad.alias("is_bad")), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "component_size"
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as one string, with colons between fields and commas between spans."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[field] for field in fields))
    )
    return array_join(formatted, ",")
