"""Distributed byte-level BPE that encodes each distinct word in a corpus exactly once.

1. Documents are hash-partitioned into blocks of a few megabytes and split into words with positions.
2. Each block sends its distinct words to buckets keyed by word hash, so even the most frequent word
   is shuffled only once per block.
3. Each bucket encodes its distinct words and returns the requested token ids to each block.
4. Each block joins the responses to its words and reassembles its documents by position.

One row per word occurrence would make the shuffles many times larger than the corpus, so positions
stay local to their block, and texts, requests and responses are compressed. Block assignment and
word order depend only on content, so a retried task produces the same requests.
"""

import math
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    get,
    make_valid_utf8,
    octet_length,
    pmod,
    raise_error,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from wearline.llm.corpus import (
    document_key,
    limit_python_batches,
    null_to_empty,
    unique_column_name,
    to_utf8,
)
from wearline.llm.pretokens import character_kinds, split_texts
from wearline.llm.vocabulary import encode_word
from wearline.operators.joins import lookup_join
from wearline.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"
_BLOCKS_PER_BUCKET = 2
# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 32


def encode_documents(
    documents: DataFrame, ranks: dict[bytes, int], block_bytes: int = 6 * 2**20
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, without special tokens.

    Null and empty texts have no tokens; null ids and duplicate rows are kept. ``block_bytes`` bounds
    task memory, unless a single document exceeds it, and does not affect the result.

    Hash partitioning cannot separate rows with the same id and text. If such duplicates would
    overflow a block, their text is encoded once in a separate pass and joined back to the rows.
    """
    keyed_df = documents.select(
        col("doc_id").cast("long"), "text", document_key().alias("key")
    )
    row_bytes = octet_length(null_to_empty("text")) + _ROW_BYTES
    key_sizes = keyed_df.groupBy("key", row_bytes.alias("size")).count()
    bytes_per_key = col("size") * col("count")
    is_skewed = (col("count") > 1) & (bytes_per_key > block_bytes)
    totals = F.sum(when(~is_skewed, bytes_per_key)), F.sum(when(is_skewed, col("size")))
    regular_blocks, skewed_blocks = (
        math.ceil((total or 0) / block_bytes)
        for total in key_sizes.agg(*totals).first()
    )
    if not skewed_blocks:
        return _encode_in_blocks(keyed_df, ranks, regular_blocks)

    skewed_keys = materialize(key_sizes.filter(is_skewed).select("key"))
    skewed_df = lookup_join(keyed_df, skewed_keys, ["key"], "semi").select(
        "key.text_hash", "text", "doc_id"
    )
    distinct_texts = (
        skewed_df.drop("doc_id").dropDuplicates(["text_hash"]).toDF("doc_id", "text")
    )
    encoded_texts = materialize(
        _encode_in_blocks(distinct_texts, ranks, skewed_blocks).toDF(
            "text_hash", "token_ids"
        )
    )
    encoded_skewed_df = lookup_join(skewed_df, encoded_texts, ["text_hash"]).select(
        "doc_id", "token_ids"
    )
    return _encode_in_blocks(
        lookup_join(keyed_df, skewed_keys, ["key"], "anti"), ranks, regular_blocks
    ).union(encoded_skewed_df)


def with_decoded_bytes(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, preserving nulls.

    Ids are looked up in a broadcast vocabulary, without a shuffle. An unknown id raises an error.
    """
    tokens_by_id = dict(zip(ranks.values(), ranks, strict=True))
    vocab_table = pa.table(
        {"tokens": [list(map(tokens_by_id.get, range(max(tokens_by_id) + 1)))]}
    )
    # array_join only accepts strings. Both casts preserve the bytes, even for partial characters.
    vocab_df = encoded_df.sparkSession.createDataFrame(vocab_table).selectExpr(
        "tokens::array<string>"
    )
    vocab_col = unique_column_name(encoded_df, "tokens")

    def decode_token(token_id: Column) -> Column:
        return coalesce(
            get(vocab_col, token_id), raise_error("An id is not in the vocabulary")
        )

    decoded = array_join(transform("token_ids", decode_token), "").cast("binary")
    return (
        encoded_df.withColumn(vocab_col, vocab_df.scalar())
        .withColumn("decoded", decoded)
        .drop(vocab_col)
    )


def _encode_in_blocks(
    documents: DataFrame, ranks: dict[bytes, int], min_blocks: int
) -> DataFrame:
    spark = documents.sparkSession
    limit_python_batches(spark)
    num_blocks = max(min_blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    num_buckets = math.ceil(num_blocks / _BLOCKS_PER_BUCKET)
    broadcast_ranks = spark.sparkContext.broadcast(ranks)
    broadcast_char_classes = spark.sparkContext.broadcast(character_kinds())
    id_dtype = np.min_scalar_type(max(ranks.values()) + 1)

    @arrow_udf(BinaryType())
    def compress(texts: pa.Array) -> pa.Array:
        return _compress(texts.to_pylist())

    def build_requests(texts: pa.Table) -> pa.Table:
        return _Block(texts, broadcast_char_classes.value, num_buckets).questions()

    def encode_requests(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_word_requests(requests, broadcast_ranks.value, id_dtype)

    def reassemble(texts: pa.Table, responses: pa.Table) -> pa.Table:
        return _Block(texts, broadcast_char_classes.value, num_buckets).reassemble(
            responses, id_dtype
        )

    # Both consumers of the blocks reuse the same shuffle output.
    blocks = documents.select(
        pmod(xxhash64("doc_id", "text"), num_blocks).alias("block"),
        col("doc_id").cast("long"),
        compress(to_utf8(make_valid_utf8("text"))).alias("text"),
    ).groupBy("block")
    requests = blocks.applyInArrow(
        build_requests, "asker long, bucket long, words binary"
    )
    buckets = requests.groupBy("bucket")
    responses = buckets.applyInArrow(
        encode_requests, "asker long, bucket long, ids binary"
    )
    return blocks.cogroup(responses.groupBy("asker")).applyInArrow(
        reassemble, "doc_id long, token_ids array<int>"
    )


class _Block:
    """A dictionary-encoded block: distinct words, their buckets, and the word at each position."""

    def __init__(
        self, texts: pa.Table, char_classes: np.ndarray, num_buckets: int
    ) -> None:
        self._documents = texts.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        word_lists = split_texts(
            list(_decompress(self._documents["text"])), char_classes
        )
        dict_encoded = word_lists.values.dictionary_encode()
        self._first_positions = word_lists.offsets
        self._word_at = dict_encoded.indices
        self._words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        self._buckets = (
            np.fromiter(map(zlib.crc32, self._words), np.int64) % num_buckets
        )
        self._asking_order = np.argsort(self._buckets, kind="stable")

    def questions(self) -> pa.Table:
        """Build one encoding request for each bucket that this block's words hash to."""
        words = self._words[self._asking_order].tolist()
        buckets, starts = np.unique(
            self._buckets[self._asking_order], return_index=True
        )
        payloads = [
            _WORD_SEPARATOR.join(words[start:end])
            for start, end in pairwise([*starts, len(words)])
        ]
        block_ids = pa.repeat(self._documents["block"][0], len(buckets))
        return pa.table(
            {"asker": block_ids, "bucket": buckets, "words": _compress(payloads)}
        )

    def reassemble(self, responses: pa.Table, id_dtype: np.dtype) -> pa.Table:
        """Assemble each document's token ids from the responses to ``questions()``."""
        stream = np.frombuffer(
            b"".join(_decompress(responses.sort_by("bucket")["ids"])), id_dtype
        )
        is_word_end = stream == np.iinfo(id_dtype).max
        end_offsets = np.flatnonzero(is_word_end) - np.arange(len(self._words))
        ids_in_request_order = pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32),
            stream[~is_word_end].astype(np.int32),
        )
        ids_by_position = ids_in_request_order.take(
            np.argsort(self._asking_order)
        ).take(self._word_at)
        doc_offsets = ids_by_position.offsets.take(self._first_positions)
        token_ids = pa.ListArray.from_arrays(doc_offsets, ids_by_position.values)
        return pa.table({"doc_id": self._documents["doc_id"], "token_ids": token_ids})


def _encode_word_requests(
    requests: Iterator[pa.RecordBatch], ranks: dict[bytes, int], id_dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Encode each request's words in order, using the dtype's maximum as an end-of-word sentinel.

    Requests are streamed, so a bucket holds only its distinct words regardless of the block count.
    """
    end_of_word = np.iinfo(id_dtype).max

    @cache
    def encode_cached(word: bytes) -> bytes:
        return np.array([*encode_word(word, ranks), end_of_word], id_dtype).tobytes()

    for batch in requests:
        word_lists = (
            payload.split(_WORD_SEPARATOR) for payload in _decompress(batch["words"])
        )
        responses = _compress(
            [b"".join(map(encode_cached, words)) for words in word_lists]
        )
        yield batch.select(["asker", "bucket"]).append_column("ids", responses)


def _compress(values: list[bytes]) -> pa.Array:
    return pa.array(map(zstandard.ZstdCompressor().compress, values), pa.binary())


def _decompress(values: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, values.to_pylist())
