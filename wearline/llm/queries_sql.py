"""DuckDB reference queries for reports that SQL can express exactly, favoring clarity over scale."""

from wearline.llm.quality_rules import STOP_WORDS

_STOP_WORDS_SQL = ", ".join(f"'{word}', '{word.capitalize()}'" for word in STOP_WORDS)

QUALITY_VERDICTS = rf"""WITH parts AS (
        SELECT doc_id, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^ \t-\r]+') AS words,
            [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^ \t-\r]')] AS lines
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM parts),
    phrases AS (
        SELECT doc_id, n, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY n)),
    repeated AS (FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT n + range) AS places FROM repeated, range(3) GROUP BY doc_id),
    counts AS (
        SELECT doc_id, len(words) AS n_words,
            length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
            len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines,
            coalesce(places, 0) AS n_repeat_words,
            len([x FOR x IN words IF list_contains([{_STOP_WORDS_SQL}], x)]) AS stops,
            len([x FOR x IN lines IF regexp_matches(x, '^[ \t-\r]*[-*•‣◦][ \t-\r]')]) AS bullets,
            len([x FOR x IN lines IF regexp_matches(x, '(\.\.\.|…)[ \t\r]*$')]) AS ellipses,
            greatest(len(words), 1) AS w, greatest(len(lines), 1) AS l
        FROM parts LEFT JOIN covered USING (doc_id)),
    judged AS (
        SELECT *, concat_ws(',',
            if(n_words < 50, 'word_count', NULL),
            if(n_repeat_words / w > 0.5, 'repeated_phrases', NULL),
            if(word_chars / w NOT BETWEEN 2 AND 12, 'word_length', NULL),
            if(n_symbols / w > 0.1, 'symbols', NULL),
            if(stops / w < 0.02, 'stop_words', NULL),
            if(n_dup_lines / l > 0.5, 'duplicate_lines', NULL),
            if(bullets / l > 0.9, 'bullet_lines', NULL),
            if(ellipses / l > 0.3, 'ellipsis_lines', NULL)) AS failed_rules
        FROM counts)
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, failed_rules = '' AS kept,
        failed_rules
    FROM judged"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _build_spans_cte(positions_table: str) -> str:
    """Build the ``spans`` CTE, merging distinct 1-based positions ``n`` into 0-based ranges per document."""
    return f"""spans AS (
        SELECT doc_id, sum(stop - start)::BIGINT AS size,
            string_agg(start || ':' || stop, ',' ORDER BY start) AS written
        FROM (
            SELECT doc_id, min(n) - 1 AS start, max(n) AS stop
            FROM (SELECT *, n - row_number() OVER (PARTITION BY doc_id ORDER BY n) AS run
                FROM {positions_table})
            GROUP BY doc_id, run)
        GROUP BY doc_id)"""


BENCHMARK_OVERLAP = f"""WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words FROM benchmark),
    windows AS (
        SELECT item, words[n:n + 12] AS run
        FROM items, unnest(range(1, greatest(len(words) - 11, 2))) AS starts(n)
        WHERE len(words) > 0),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM texts),
    runs AS (
        SELECT doc_id, n, list(word) OVER (
            PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS following
        FROM placed),
    found AS (
        SELECT doc_id, n, width, item
        FROM runs CROSS JOIN (SELECT DISTINCT len(run) AS width FROM windows)
        JOIN windows ON run = following[:width] AND len(run) = width),
    hits AS (SELECT DISTINCT doc_id, unnest(range(n, n + width)) AS n FROM found),
    {_build_spans_cte("hits")},
    sources AS (
        SELECT doc_id, count(DISTINCT item) AS total, string_agg(DISTINCT item ORDER BY item) AS ids
        FROM found GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(size, 0) AS n_hit, coalesce(total, 0) AS n_items,
        sha256(coalesce(ids, '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(written, '') AS hit_spans
    FROM texts LEFT JOIN spans USING (doc_id) LEFT JOIN sources USING (doc_id)"""

DEDUPLICATED_LINES = rf"""WITH split AS (
        SELECT doc_id, string_split(text, chr(10)) AS pieces FROM documents WHERE text <> ''),
    lines AS (
        SELECT doc_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS n FROM split),
    windows AS (
        SELECT doc_id, n, lead(n, 2) OVER w AS last, [x, lead(x) OVER w, lead(x, 2) OVER w] AS three
        FROM (SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS x FROM lines)
        WHERE x <> '' WINDOW w AS (PARTITION BY doc_id ORDER BY n) QUALIFY last IS NOT NULL),
    later AS (FROM windows QUALIFY row_number() OVER (PARTITION BY three ORDER BY doc_id, n) > 1),
    removed AS (SELECT DISTINCT doc_id, unnest(range(n, last + 1)) AS n FROM later),
    {_build_spans_cte("removed")},
    rest AS (
        SELECT doc_id, string_agg(line, chr(10) ORDER BY n) AS kept
        FROM lines ANTI JOIN removed USING (doc_id, n) GROUP BY doc_id)
    SELECT doc_id, if(size IS NULL, text, coalesce(kept, '')) AS text,
        coalesce(len(pieces), 0) AS n_lines, coalesce(size, 0) AS n_removed_lines,
        coalesce(written, '') AS removed_spans
    FROM documents LEFT JOIN split USING (doc_id) LEFT JOIN spans USING (doc_id)
        LEFT JOIN rest USING (doc_id)"""
