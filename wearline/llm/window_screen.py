"""A fast hash prefilter for texts that may contain a window (word n-gram) of a benchmark item.

The prefilter stores sorted window hashes, keyed by window length. At eight bytes per word, it fits
far more items in memory than an automaton. It has no false negatives, and a false positive only
costs an unnecessary search.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import xxhash

from wearline.session import register_pickle_by_value

register_pickle_by_value(__name__)

Prefilter = dict[int, np.ndarray]

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_prefilter(items: Iterable[Sequence[bytes]], window_words: int) -> Prefilter:
    """Build a prefilter from tokenized items. An item shorter than a window is hashed whole."""
    word_hashes, word_counts = _hash_words(items)
    remaining_words = np.repeat(np.cumsum(word_counts), word_counts) - np.arange(
        len(word_hashes)
    )
    window_lengths = np.repeat(np.minimum(word_counts, window_words), word_counts)
    window_lengths[remaining_words < window_lengths] = 0
    return {
        length: np.unique(hashes[is_window_start])
        for length, hashes in _hash_ngrams(word_hashes, window_words)
        if (is_window_start := window_lengths[: len(hashes)] == length).any()
    }


def probe_prefilter(
    prefilter: Prefilter, texts: Iterable[Sequence[bytes]]
) -> np.ndarray:
    """Return a boolean mask of the tokenized texts that have an n-gram hash in the prefilter."""
    word_hashes, word_counts = _hash_words(texts)
    text_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    is_candidate = np.zeros(len(word_counts), bool)
    for length, hashes in _hash_ngrams(word_hashes, max(prefilter, default=0)):
        if (lookup := prefilter.get(length)) is not None:
            starts = np.flatnonzero(
                lookup.take(lookup.searchsorted(hashes), mode="clip") == hashes
            )
            start_text_ids = text_indices[starts]
            end_text_ids = text_indices[starts + length - 1]
            is_candidate[start_text_ids[start_text_ids == end_text_ids]] = True
    return is_candidate


def _hash_words(texts: Iterable[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the word count of each text."""
    hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64) for words in texts
    ]
    return np.concatenate([np.empty(0, np.uint64), *hashes]), np.fromiter(
        map(len, hashes), int
    )


def _hash_ngrams(
    word_hashes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length up to ``max_length`` with the n-gram hashes at every start position."""
    hashes = word_hashes
    for length in range(1, max_length + 1):
        yield length, hashes
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]
