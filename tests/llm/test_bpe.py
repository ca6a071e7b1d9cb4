"""Test byte-level BPE for parity with tiktoken and for lossless round trips."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_text,
    read_sorted_rows,
)
from tests.support import get_physical_plan
from wearline.llm import bpe, queries
from wearline.llm.pretokens import SPLIT_PATTERN, character_kinds, split_texts
from wearline.llm.vocabulary import encode_word, read_ranks

CHAR_KINDS = character_kinds()
EDGE_CASE_TEXT = st.text(
    "'''   \n\tsStrevmld1.é\N{NO-BREAK SPACE}\N{EM SPACE}\x1c🙂", max_size=14
)
# Regex engines disagree on recently assigned Unicode characters, so those are tested separately.
ASSIGNED_UNICODE_TEXT = st.text(st.characters(exclude_categories=["Cn", "Cs"]))


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoder.encode_ordinary(text or "")


@given(st.lists(EDGE_CASE_TEXT | ASSIGNED_UNICODE_TEXT, max_size=20))
def test_pretokenization_matches_split_pattern(texts):
    expected = [
        [word.encode() for word in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]
    assert (
        split_texts([text.encode() for text in texts], CHAR_KINDS).to_pylist()
        == expected
    )


def test_character_classification_matches_tiktoken(expected_ids):
    # An apostrophe starts a new word, and thus a contraction, only after a letter, number or
    # whitespace character.
    (contraction_id,) = expected_ids("'s")
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    expected = [
        cp for cp in code_points if expected_ids(f"{chr(cp)}'s")[-1] == contraction_id
    ]
    assert expected == [cp for cp in code_points if CHAR_KINDS[cp] and cp != ord(" ")]


def test_long_and_repetitive_words_merge_in_rank_order(ranks, expected_ids):
    rng = random.Random(0)
    words = ["a" * 7, "a" * 20_001, "=" * 333, "".join(rng.choices("acgté", k=20_000))]
    for word in words:
        assert encode_word(word.encode(), ranks) == expected_ids(word)


@pytest.mark.parametrize("block_bytes", [20_000, 2**30])
def test_edge_case_and_long_texts_round_trip(
    strained, ranks, expected_ids, block_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *(generate_text(seed, 80) for seed in range(100)),
    ]
    encoded_df = bpe.encode_documents(documents(strained, texts), ranks, block_bytes)
    rows = sort_by_id(bpe.with_decoded_bytes(encoded_df, ranks))
    assert [row.token_ids for row in rows] == list(map(expected_ids, texts))
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]


def test_null_and_empty_texts_produce_no_tokens(spark, ranks):
    assert sort_by_id(bpe.encode_documents(documents(spark, [None, ""]), ranks)) == [
        (0, []),
        (1, []),
    ]


def test_word_requested_by_multiple_blocks_is_encoded_once(ranks, monkeypatch):
    calls = []
    monkeypatch.setattr(bpe, "encode_word", lambda word, _: calls.append(word) or [0])
    words = bpe._compress([b"a\xffb", b"b\xffc", b"a"])
    batch = pa.record_batch({"asker": [0, 1, 2], "bucket": [0] * 3, "words": words})
    assert len(list(bpe._encode_word_requests([batch, batch], ranks, np.uint16))) == 2
    assert sorted(calls) == [b"a", b"b", b"c"]


def test_decoding_preserves_nulls_and_rejects_unknown_ids(spark, ranks):
    def decode(ids_sql):
        df = spark.range(1).selectExpr(f"CAST({ids_sql} AS array<int>) AS token_ids")
        return bpe.with_decoded_bytes(df, ranks).first().decoded

    assert decode("NULL") is None
    with pytest.raises(SparkRuntimeException, match="not in the vocabulary"):
        decode("array(9999999)")


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks(str(tmp_path / "ranks"))


def test_sample_report_matches_tiktoken_and_reuses_exchange(
    spark, sample_dir, expected_ids
):
    report = queries.token_digests(spark, sample_dir)
    for document, row in zip(
        read_sorted_rows(sample_dir, "documents"), sort_by_id(report), strict=True
    ):
        ids = expected_ids(document["text"])
        hash_inputs = " ".join(map(str, ids)), document["text"] or ""
        assert row[1:] == (
            len(ids),
            *(hashlib.sha256(x.encode()).hexdigest() for x in hash_inputs),
        )
    plan = get_physical_plan(report)
    assert "ReusedExchange" in plan
    assert "Subquery" in plan and not regex.search(r"Subquery [^\n]*? AS tokens#", plan)
