"""Test decontamination against a brute-force n-gram matcher."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import udf

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_text,
    read_sorted_rows,
    table,
)
from tests.support import get_physical_plan
from wearline.llm import queries
from wearline.llm.decontamination import decontaminate, with_contamination
from wearline.llm.suffix_automaton import SuffixAutomaton
from wearline.llm.window_screen import build_prefilter, probe_prefilter

BENCHMARK_SCHEMA = "item_id long, text string"
WORD_LISTS = st.lists(st.sampled_from("abc"), max_size=12)


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def build_matcher(items, ngram_size=13):
    """Return a function that maps words to their matched positions and benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, words in items:
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[i : i + ngram_size])].add(str(item_id))

    def match(words):
        lengths = set(map(len, ngram_index))
        spans = (range(i, i + n) for n in lengths for i in range(len(words) - n + 1))
        lookups = [
            (span, ngram_index.get(tuple(words[span.start : span.stop])))
            for span in spans
        ]
        return (
            {i for span, ids in lookups if ids for i in span},
            {item_id for _, ids in lookups if ids for item_id in ids},
        )

    return match


@given(st.lists(WORD_LISTS, max_size=6), st.lists(WORD_LISTS), st.integers(1, 5))
def test_suffix_automaton_matches_brute_force(items, chunks, ngram_size):
    items, text = [(str(n), words) for n, words in enumerate(items)], sum(chunks, [])
    ranges, item_ids = SuffixAutomaton(items, ngram_size).search(text)
    assert ({i for a, b in ranges for i in range(a, b)}, item_ids) == build_matcher(
        items, ngram_size
    )(text)


@given(st.lists(WORD_LISTS, max_size=6), st.lists(WORD_LISTS), st.integers(1, 5))
def test_prefilter_matches_brute_force(items, texts, ngram_size):
    def encode(word_lists):
        return [[word.encode() for word in words] for words in word_lists]

    match = build_matcher(enumerate(items), ngram_size)
    candidate_mask = probe_prefilter(
        build_prefilter(encode(items), ngram_size), encode(texts)
    )
    assert candidate_mask.tolist() == [bool(match(words)[0]) for words in texts]


def test_corpus_scan_count_is_bounded_with_many_benchmark_shards(spark):
    items = [(n, generate_text(n, 20)) for n in range(36)]
    texts = [
        f"{items[n][1]} {generate_text(100 + n, 5)} {items[35 - n][1]}"
        for n in range(18)
    ]
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda text: read_count.add(1) or text, "string"
    ).asNondeterministic()
    corpus = documents(spark, [*texts, generate_text(99, 30)]).withColumn(
        "text", counting_udf("text")
    )

    rows = sort_by_id(
        with_contamination(corpus, table(spark, BENCHMARK_SCHEMA, items), shard_bytes=1)
    )
    expected = [(40, sorted([str(n), str(35 - n)])) for n in range(18)]
    assert [(row.n_hit, row.item_ids) for row in rows] == [*expected, (0, [])]
    assert read_count.value == 3 * len(rows)


@pytest.mark.parametrize("shard_bytes", [500, 2**20])
def test_edge_cases_match_brute_force_with_one_or_many_shards(strained, shard_bytes):
    rng = random.Random(0)
    items = [
        (n, generate_text(n, length))
        for n, length in enumerate([30, 13, 12, 3, 40, 60, 25])
    ]
    items += [
        (10, items[0][1].upper()),
        (4, "Straße école"),
        (11, None),
        (12, "?!"),
        items[1],
    ]
    passages = [
        " ".join(text.split()[rng.randrange(3) :]) for _, text in items * 3 if text
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "STRAßE, école",
        f"{generate_text(99, 50_000)} {items[5][1]}",
    ]
    texts += [
        f" — {generate_text(100 + n, 9)}.\n".join(rng.sample(passages, 3))
        for n in range(30)
    ]

    result_df = with_contamination(
        documents(strained, texts),
        table(strained, BENCHMARK_SCHEMA, items),
        shard_bytes=shard_bytes,
    )
    match = build_matcher([(item_id, tokenize_words(text)) for item_id, text in items])
    for text, row in zip(texts, sort_by_id(result_df), strict=True):
        words = tokenize_words(text)
        hits, item_ids = match(words)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hits),
            sorted(item_ids),
        )
        assert tokenize_words(row.clean_text) == [
            word for i, word in enumerate(words) if i not in hits
        ]
        assert hits or row.clean_text == text


def test_drops_documents_at_five_percent_overlap_and_strips_smaller_overlaps(spark):
    passage = " ".join(f"q{n}" for n in range(13))
    texts = [
        f"{generate_text(1, 247)} {passage}",
        f"{generate_text(1, 248)} ({passage})",
        generate_text(2, 20),
        None,
    ]
    clean_df = decontaminate(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, [(None, passage)])
    )
    assert sort_by_id(clean_df) == [
        (1, f"{generate_text(1, 248)} ()"),
        (2, texts[2]),
        (3, None),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    (row,) = with_contamination(
        documents(spark, ["a b"]), table(spark, BENCHMARK_SCHEMA, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


def test_sample_report_matches_brute_force_without_shuffle(spark, sample_dir):
    report = queries.benchmark_overlap(spark, sample_dir)
    match = build_matcher(
        [
            (x["item_id"], tokenize_words(x["text"]))
            for x in read_sorted_rows(sample_dir, "benchmark")
        ]
    )
    for document, row in zip(
        read_sorted_rows(sample_dir, "documents"), sort_by_id(report), strict=True
    ):
        words = tokenize_words(document["text"])
        hits, item_ids = match(words)
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        contaminated = bool(hits) and 20 * len(hits) >= len(words)
        assert row[1:6] == (len(words), len(hits), len(item_ids), digest, contaminated)
    assert "Exchange" not in get_physical_plan(report)
