r"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Boundaries match ``SPLIT_PATTERN``. They depend only on the classes of adjacent characters, so they
are computed for a batch of texts with vectorized operations, without allocating an object per word.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from wearline.session import register_pickle_by_value

register_pickle_by_value(__name__)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _NUMBER, _SPACE = 1, 2, 3


@cache
def character_kinds() -> np.ndarray:
    """Build a lookup table from code point to class: letter, number, whitespace or other (0).

    Regex engines use different Unicode versions, which disagree on thousands of new letters. The
    classes are therefore read from the engine in tiktoken, the library that defines the encoding.
    """
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    characters = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([value]): value for value in range(256)}
    class_table = np.zeros(0x110000, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(encoding.encode_ordinary(characters)).decode()
        class_table[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return class_table


def split_texts(texts: Sequence[bytes], class_table: np.ndarray) -> pa.LargeListArray:
    """Split each UTF-8 text into pre-tokens using the lookup table from ``character_kinds``."""
    data = b"".join(texts)
    raw = np.frombuffer(data, np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_text_boundary = np.zeros(len(raw) + 1, bool)
    is_text_boundary[text_offsets] = True

    byte_classes = _classify_bytes(raw, class_table)
    is_token_boundary = is_text_boundary.copy()
    is_token_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word; if it is a space, attach it to the word.
    last_whitespace = np.flatnonzero(
        (byte_classes[:-1] == _SPACE)
        & is_token_boundary[1:-1]
        & ~is_text_boundary[1:-1]
    )
    is_token_boundary[last_whitespace + 1] = raw[last_whitespace] != ord(" ")
    while (is_continuation := (raw[last_whitespace] & 0xC0) == 0x80).any():
        last_whitespace -= is_continuation
    is_token_boundary[last_whitespace] = True

    # A pre-token that starts with an apostrophe and a contraction suffix ends after that suffix.
    apostrophes = np.flatnonzero((raw == ord("'")) & is_token_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[raw[matches + offset] == letter]
        is_token_boundary[matches + 1] = False
        is_token_boundary[matches + 1 + len(suffix)] = True

    token_offsets = np.flatnonzero(is_token_boundary).astype(np.int64, copy=False)
    buffers = [None, pa.py_buffer(token_offsets), pa.py_buffer(data)]
    pretokens = pa.Array.from_buffers(
        pa.large_binary(), len(token_offsets) - 1, buffers
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(token_offsets, text_offsets), pretokens
    )


def _classify_bytes(raw: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(
        bytearray(raw).translate(class_table[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(raw >= 0x80)
    code_points = np.frombuffer(
        raw[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii] = np.repeat(
        class_table[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes
