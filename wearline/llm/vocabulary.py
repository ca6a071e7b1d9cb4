"""Load a byte-level BPE vocabulary and encode words as token IDs."""

import base64
import heapq
import os
from pathlib import Path

from wearline.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
_MAX_FILE_BYTES = 64 * 2**20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks also serve as token IDs.

    Defaults to ``DEFAULT_RANKS_FILE`` under ``$TOKENIZER_DIR``. The file is only needed on the
    submitting machine. Files over 64 MB are rejected because the vocabulary is broadcast.
    """
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS_FILE
    )
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{file} is no byte-level vocabulary: it lacks some single bytes"
        )
    return ranks


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    A heap of candidate merges keeps this O(n log n), even for very long words.
    """
    if word in ranks:
        return [ranks[word]]
    n_bytes, get_rank = len(word), ranks.get
    # End offset of the token starting at each byte, or 0 once merged into the previous token.
    token_ends = [*range(1, n_bytes + 1), 0]
    prev_starts = list(range(-1, n_bytes))
    merge_heap = [
        (rank, i, i + 1, i + 2)
        for i in range(n_bytes - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if token_ends[start] != middle or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        prev_start = prev_starts[start]
        next_end = token_ends[end]
        if start and (rank := get_rank(word[prev_start:end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_start, start, end))
        if next_end and (rank := get_rank(word[start:next_end])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, next_end))
    return [ranks[word[start:end]] for start, end in enumerate(token_ends) if end]
