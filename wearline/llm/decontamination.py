"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a suffix automaton and each document's words are streamed through it,
so the corpus is not shuffled. A benchmark too large for one automaton is split into size-bounded
shards. A single pass then prefilters the corpus for many shards at once, and their automata scan
only the candidate documents.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

import re
import string
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wearline.llm.corpus import (
    document_key,
    evaluate_once,
    limit_python_batches,
    null_to_empty,
    apply_text_transform,
    unique_column_name,
    to_utf8,
    with_struct_fields,
)
from wearline.llm.suffix_automaton import SuffixAutomaton
from wearline.llm.window_screen import build_prefilter, probe_prefilter
from wearline.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_WORD_PATTERN = re.compile(rb"[^ ]+")
_SPANS_TYPE = "array<struct<start long, end long>>"
_HITS_SCHEMA = f"hit_spans {_SPANS_TYPE}, item_ids array<string>"
_MATCH_SCHEMA = f"n_words long, n_hit long, {_HITS_SCHEMA}, clean_text binary"
# A prefilter for this many shards uses less memory than a single shard's automaton.
_SHARDS_PER_PREFILTER = 32

_Shard = list[tuple[str, bytes]]


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_percent: float = 5,
    shard_bytes: int = 2**20,
) -> DataFrame:
    """Annotate documents with their overlap with ``benchmark``, which has ``item_id`` and ``text``.

    A word is a hit if it is part of an n-gram of ``window_words`` words shared with an item, or of
    a full match of a shorter item. Adds ``n_words``, ``n_hit``, ``hit_spans`` (word index ranges),
    ``item_ids`` (sorted strings), ``clean_text`` (the text with the spans removed) and
    ``contaminated`` (true if there are hits and they cover at least ``max_percent`` of the words).

    Null and empty texts on either side have no words, are left unchanged and match nothing. Item
    ids are deduplicated, and a null item id is reported as the empty string. ``shard_bytes`` limits
    the text size per automaton and does not affect the result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    limit_python_batches(documents.sparkSession)
    key_col = unique_column_name(documents, "key")
    prior_col = unique_column_name(documents, "known")

    shards = _iter_shards(benchmark, shard_bytes)
    first_shard_bc = documents.sparkSession.sparkContext.broadcast(next(shards))
    match_dfs = []
    while shard_batch := list(islice(shards, _SHARDS_PER_PREFILTER)):
        match_dfs.append(_match_with_prefilter(documents, shard_batch, window_words))

    df = documents.withColumn(prior_col, _null_hits())
    if match_dfs:
        hits_df = (
            _merge_matches(match_dfs)
            .select("key", struct("hit_spans", "item_ids"))
            .toDF(key_col, prior_col)
        )
        df = documents.withColumn(key_col, document_key()).join(
            materialize(hits_df), key_col, "left"
        )

    def finalize_matches(matches: Column) -> Column:
        n_hit = matches["n_hit"]
        text = coalesce(matches["clean_text"].cast("string"), col("text"))
        is_contaminated = (n_hit > 0) & (
            100 * n_hit >= max_percent * matches["n_words"]
        )
        return matches.withField("clean_text", text).withField(
            "contaminated", is_contaminated
        )

    result = evaluate_once(
        _match_shard(first_shard_bc, window_words, col(prior_col)), finalize_matches
    )
    return with_struct_fields(df, result).drop(key_col, prior_col)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop contaminated documents and remove the hit spans from the ``text`` of the rest."""

    def remove_contamination(df: DataFrame) -> DataFrame:
        annotated_df = with_contamination(df, benchmark, **options)
        return annotated_df.where(~col("contaminated")).withColumn(
            "text", col("clean_text")
        )

    return apply_text_transform(documents, remove_contamination)


def _iter_shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[_Shard]:
    """Yield at least one shard of items. Only a single-item shard can exceed ``shard_bytes``."""
    shard, size = [], 0
    items_df = benchmark.select(
        null_to_empty(col("item_id").cast("string")), to_utf8("text")
    )
    for item_id, text in items_df.toLocalIterator():
        if shard and size + len(text) > shard_bytes:
            yield shard
            shard, size = [], 0
        if text:
            shard.append((item_id, bytes(text)))
            size += len(text)
    yield shard


def _match_with_prefilter(
    documents: DataFrame, shards: list[_Shard], window_words: int
) -> DataFrame:
    """Return ``key``, ``hit_spans`` and ``item_ids`` for documents that match any of the shards."""
    broadcast = documents.sparkSession.sparkContext.broadcast
    item_words = (_words(text) for shard in shards for _, text in shard)
    prefilter_bc = broadcast(build_prefilter(item_words, window_words))
    shard_broadcasts = [broadcast(shard) for shard in shards]

    @arrow_udf("boolean")
    def is_candidate(texts: pa.Array) -> pa.Array:
        return pa.array(
            probe_prefilter(prefilter_bc.value, map(_words, texts.to_pylist()))
        )

    keyed_df = documents.select(document_key().alias("key"), "text")
    # The shuffle packs the few candidates into few tasks, each of which must build an automaton.
    candidates_df = materialize(
        keyed_df.where(is_candidate(to_utf8("text"))).dropDuplicates(["key"])
    )
    match_cols = (
        _match_shard(shard_bc, window_words, _null_hits())
        for shard_bc in shard_broadcasts
    )
    hits_df = materialize(
        _merge_matches(
            [
                with_struct_fields(candidates_df, x).where("n_hit > 0")
                for x in match_cols
            ]
        )
    )
    for bc in (prefilter_bc, *shard_broadcasts):
        bc.unpersist()
    return hits_df


def _merge_matches(match_dfs: list[DataFrame]) -> DataFrame:
    """Concatenate spans and item ids by ``key``. Each input has at most one row per key."""
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    return reduce(DataFrame.union, match_dfs).groupBy("key").agg(*agg_exprs)


def _null_hits() -> Column:
    return lit(None).cast(f"struct<{_HITS_SCHEMA}>")


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _match_shard(shard_bc: Broadcast, window_words: int, prior_hits: Column) -> Column:
    """Match ``text`` against one benchmark shard and merge the result with ``prior_hits``."""
    result_type = to_arrow_type(StructType.fromDDL(_MATCH_SCHEMA))

    @arrow_udf(_MATCH_SCHEMA)
    def match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenized_items = ((item_id, _words(text)) for item_id, text in shard_bc.value)
        automaton = SuffixAutomaton(tokenized_items, window_words)
        for texts, prior_batch in batches:
            pairs = zip(texts.to_pylist(), prior_batch.to_pylist(), strict=True)
            yield pa.array(
                [_match_text(automaton, *pair) for pair in pairs], result_type
            )

    return match(to_utf8("text"), prior_hits)


def _match_text(
    automaton: SuffixAutomaton, text: bytes, prior_hits: dict | None
) -> tuple:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    ranges, item_ids = automaton.search(words)
    if prior_hits:
        ranges += [(span["start"], span["end"]) for span in prior_hits["hit_spans"]]
        item_ids.update(prior_hits["item_ids"])
    if not ranges:
        return len(words), 0, [], [], None

    spans = _merge_ranges(ranges)
    offsets = [word.span() for word in _WORD_PATTERN.finditer(normalized)]
    bounds = [
        0,
        *(pos for a, b in spans for pos in (offsets[a][0], offsets[b - 1][1])),
        len(text),
    ]
    clean_text = b"".join(
        text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return len(words), sum(b - a for a, b in spans), spans, sorted(item_ids), clean_text


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
