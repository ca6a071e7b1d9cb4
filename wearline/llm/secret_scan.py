"""Detect credentials in text and use ownership counts to distinguish live secrets from examples.

A value found under many owners was copied from documentation, while one unique to a single owner is
probably real. Candidates are therefore hashed, and distinct repositories and owners are counted per
hash across the corpus. Document text and plaintext secrets are never shuffled or stored.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline_outer, when

from wearline.llm.corpus import limit_python_batches, null_to_empty
from wearline.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


class Detector(NamedTuple):
    """A secret detection regex, valid in both Python and RE2, matched leftmost without overlaps.

    The secret is the ``value`` capture group if present, otherwise the whole match. Secrets shorter
    than ``min_length`` are dropped. If the detector is not ``certain``, its matches are reported
    only when they are classified as live.
    """

    kind: str
    pattern: str
    min_length: int
    certain: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        8,
        certain=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", 16, certain=True),
    Detector("hex", r"[0-9a-f]{32,}", 32, certain=True),
    # Documented access token prefixes of common services.
    Detector(
        "service_token",
        r"\b(?:AIza|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|[rs]k_live_|sk-|xox[abprs]-)"
        r"[A-Za-z0-9_-]{20,}",
        20,
    ),
    Detector("bearer", r"Bearer +(?P<value>[A-Za-z0-9+/_.=-]+)", 20),
    Detector("url_password", r"://[^\s:/@]+:(?P<value>[^\s/@]+)@", 8),
    Detector(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?P<value>[\w+/=\r\n]+)", 64
    ),
)

_PLACEHOLDER_PATTERN = re.compile(
    r"changeme|dummy|example|placeholder|redacted|sample|xxxx|your", re.I
)
# In source code, the value assigned to a token is usually an identifier. These patterns match its
# parts: standalone uppercase words, and other words with a vowel near the start.
_UPPERCASE_WORD_PATTERN = r"(?<![a-z])[A-Z]{2,14}(?![A-Za-z])"
_WORD_PATTERN = (
    r"(?=[AEIOU]|[A-Z]?[a-z]{0,3}[aeiouy])(?:[a-z]{2,14}|[A-Z][a-z]{2,13})(?![a-z])"
)
_IDENTIFIER_PATTERN = re.compile(
    rf"(?:[._]*+(?:{_WORD_PATTERN}|{_UPPERCASE_WORD_PATTERN}))++\d?_*"
)
_MIN_ENTROPY_BITS = 2.5
_CANDIDATE_SCHEMA = (
    "kind string, start long, end long, certain boolean, random boolean, digest string"
)


def find_secrets(
    documents: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = 3,
    min_example_repos: int = 5,
) -> DataFrame:
    """Return one row per candidate secret with its offsets, ownership counts and verdict.

    ``repository_col`` and ``owner_col`` identify each document's repository and owner. ``start``
    and ``end`` (exclusive) are code point offsets, and ``digest`` is the secret's SHA-256. The
    first matching rule determines the ``verdict``:

    - ``example``: at least ``min_example_owners`` owners and ``min_example_repos`` repositories
    - ``placeholder``: a source code identifier, or not random enough to be a real credential
    - ``shared``: more than one owner
    - ``live``: looks random and is unique to one owner

    ``reported`` is true for live candidates and all matches from ``certain`` detectors. Null and
    empty texts produce no rows. Null counts as one repository or owner. Duplicate input rows
    produce duplicate candidates but do not affect the counts.
    """
    limit_python_batches(documents.sparkSession)
    candidates = materialize(
        documents.select(
            "doc_id",
            col(repository_col).alias("repository"),
            col(owner_col).alias("owner"),
            inline_outer(_build_scanner(detectors)(null_to_empty("text"))),
        ).filter(col("digest").isNotNull())
    )
    # Aggregate in three stages so that a very common digest does not overload a single task.
    ownership_counts = materialize(
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    n_owners = col("n_owners")
    n_repos = col("n_repositories")
    verdict = (
        when(
            (n_owners >= min_example_owners) & (n_repos >= min_example_repos), "example"
        )
        .when(~col("random"), "placeholder")
        .when(n_owners > 1, "shared")
        .otherwise("live")
    )
    # Both sides of the join are materialized, which lets AQE split skewed digest partitions.
    return candidates.join(ownership_counts, "digest").select(
        *("doc_id", "kind", "start", "end", "digest", "n_repositories", "n_owners"),
        verdict.alias("verdict"),
        (col("certain") | (verdict == "live")).alias("reported"),
    )


def _build_scanner(detectors: Sequence[Detector]):
    patterns = [re.compile(detector.pattern, re.ASCII) for detector in detectors]
    field_types = (
        pa.string(),
        pa.int64(),
        pa.int64(),
        pa.bool_(),
        pa.bool_(),
        pa.string(),
    )
    field_names = [field.split()[0] for field in _CANDIDATE_SCHEMA.split(",")]
    result_type = pa.list_(pa.struct(zip(field_names, field_types, strict=True)))

    @arrow_udf(f"array<struct<{_CANDIDATE_SCHEMA}>>")
    def scan(texts: pa.Array) -> pa.Array:
        candidates = [[] for _ in range(len(texts))]
        for detector, pattern in zip(detectors, patterns, strict=True):
            # Prefilter with RE2, which skips the many non-matching texts much faster than Python.
            has_match = pc.match_substring_regex(texts, detector.pattern)
            for row_index in pc.indices_nonzero(has_match).to_pylist():
                text = (
                    texts[row_index].as_buffer().to_pybytes().decode(errors="replace")
                )
                candidates[row_index].extend(_iter_candidates(text, detector, pattern))
        return pa.array(candidates, result_type)

    return scan


def _iter_candidates(
    text: str, detector: Detector, pattern: re.Pattern
) -> Iterator[tuple]:
    for match in pattern.finditer(text):
        value = match.groupdict().get("value") or match[0]
        if len(value) >= detector.min_length:
            digest = hashlib.sha256(value.encode()).hexdigest()
            yield detector.kind, *match.span(), detector.certain, _looks_random(
                value
            ), digest


def _looks_random(value: str) -> bool:
    if _PLACEHOLDER_PATTERN.search(value) or _IDENTIFIER_PATTERN.fullmatch(value):
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS
