"""Rule-based quality filtering, with threshold rules compiled into a single projection.

Uses only built-in expressions and requires no shuffle. Words are delimited by ASCII whitespace.
Lines are delimited by line feeds and count only if they contain a word.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wearline.llm.corpus import evaluate_once, null_to_empty, with_struct_fields


class Rule(NamedTuple):
    """Inclusive ``minimum`` and ``maximum`` bounds on a count or on the ratio of two counts."""

    name: str
    count: str
    per: str | None = None
    minimum: float | None = None
    maximum: float | None = None


DEFAULT_RULES = (
    Rule("word_count", "n_words", minimum=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", maximum=0.5),
    Rule("word_length", "word_chars", per="n_words", minimum=2, maximum=12),
    Rule("symbols", "n_symbols", per="n_words", maximum=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", minimum=0.02),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", maximum=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", maximum=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", maximum=0.3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"a and are as at be by for from have in is it of on that the this to was with".split(),
    *"als auf das dem den der des die ein eine für im ist mit nicht sich und von zu".split(),
    *"au dans de du en est et la le les par pas pour que qui sur un une".split(),
    *"al con del el es las lo los no para por se una y".split(),
)

_PHRASE_WORDS = 3
_POSITION_BITS = 31


def with_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts referenced by the rules, ``failed_rules`` (in rule order) and ``kept``.

    Null and empty texts have zero counts. A ratio with a zero denominator evaluates to zero.
    """
    return with_struct_fields(
        documents, evaluate_quality_rules(col("text"), rules, stop_words)
    )


def evaluate_quality_rules(
    text: Column,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> Column:
    """Return the ``with_quality_rules`` columns as a struct, computing only referenced counts."""
    count_names = list(
        dict.fromkeys(name for rule in rules for name in (rule.count, rule.per) if name)
    )
    if not count_names:
        raise ValueError("At least one rule is needed")

    def compute_counts(parts: Column) -> Column:
        count_columns = _build_count_columns(
            parts["text"], parts["words"], parts["lines"], stop_words
        )
        if unknown := sorted(set(count_names) - set(count_columns)):
            raise ValueError(
                f"Unknown counts {unknown}; choose from {sorted(count_columns)}"
            )
        return struct(
            *(count_columns[name].cast("long").alias(name) for name in count_names)
        )

    def apply_rules(counts: Column) -> Column:
        failed = array_compact(
            array(*(when(_violates_rule(r, counts), r.name) for r in rules))
        )
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return evaluate_once(
        evaluate_once(evaluate_once(null_to_empty(text), _parts), compute_counts),
        apply_rules,
    )


def _violates_rule(rule: Rule, counts: Column) -> Column:
    value = counts[rule.count]
    if rule.per:
        value = value / greatest(counts[rule.per], lit(1))
    too_low = lit(False) if rule.minimum is None else value < rule.minimum
    too_high = lit(False) if rule.maximum is None else value > rule.maximum
    return too_low | too_high


def _parts(text: Column) -> Column:
    # Splitting on a single literal character bypasses the regex engine and is several times faster.
    normalized = text
    for character in "\t\n\v\f\r":
        normalized = replace(normalized, lit(character), lit(" "))
    words = array_remove(split(normalized, " "), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return struct(text.alias("text"), words.alias("words"), lines.alias("lines"))


def _build_count_columns(
    text: Column, words: Column, lines: Column, stop_words: Iterable[str]
) -> dict[str, Column]:
    """Return every count expression that a rule can reference, keyed by name."""
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def ends_in_ellipsis(line: Column) -> Column:
        trimmed = rtrim(line, lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_distinct_words": size(array_distinct(words)),
        "n_repeat_words": _count_repeated_phrase_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, ends_in_ellipsis)),
    }


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Sorting groups equal trigrams in O(n log n). Hashes are sorted first because that is cheap, and
    only trigrams with matching hashes are then compared by their words.
    """
    position_mask = 2**_POSITION_BITS - 1

    def get_ngram(start: Column) -> list[Column]:
        return [
            get(words, start + offset if offset else start)
            for offset in range(_PHRASE_WORDS)
        ]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(position_mask).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _PHRASE_WORDS)
    packed_hashes = transform(starts, pack_hash_and_start)
    candidates = _find_duplicates(
        packed_hashes, lambda x: shiftright(x, _POSITION_BITS)
    )
    duplicates = _find_duplicates(
        transform(candidates, unpack_ngram), lambda x: x["phrase"]
    )
    positions = transform(
        duplicates, lambda x: sequence(x["start"], x["start"] + _PHRASE_WORDS - 1)
    )
    count = size(array_distinct(flatten(positions)))
    return when(size(words) > _PHRASE_WORDS, count).otherwise(0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. The key must be a prefix of the items' sort order."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).eqNullSafe(key(get(sorted_items, i - 1)))
            | key(item).eqNullSafe(key(get(sorted_items, i + 1))),
        )

    return evaluate_once(sort_array(items), filter_adjacent_duplicates)
