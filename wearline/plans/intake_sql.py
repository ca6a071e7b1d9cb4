"""The ingestion queries in DuckDB SQL."""

from wearline.columns import MEASUREMENTS

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_HAS_KEYS = """len(tokens) = 26
    AND regexp_full_match(tokens[1], '[0-9]{1,18}')
    AND regexp_full_match(tokens[2], '[0-9]{1,18}')"""
_IS_VALID_READING = f"""{_HAS_KEYS}
    AND len([t FOR t IN tokens[3:] IF NOT regexp_full_match(t, '{_NUMBER}|NaN')]) = 0"""

_VERIFIED = """verified AS (
    SELECT raw_files.* FROM raw_files JOIN file_manifest USING (delivery_id, file_name)
    WHERE sha256(file_text) = expected_sha256
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id, file_name ORDER BY origin <> 'primary', file_id) = 1)"""


def _lines_ctes(source: str) -> str:
    return rf"""split AS (
            SELECT * EXCLUDE (file_text), string_split(file_text, chr(10)) AS parts FROM {source}),
        numbered AS (
            SELECT * EXCLUDE (parts), generate_subscripts(parts, 1)::BIGINT AS line_no,
                unnest(parts) AS line
            FROM split),
        lines AS (
            SELECT *, regexp_extract_all(line, '[^ \t\r]+') AS tokens FROM numbered
            WHERE len(tokens) > 0)"""


_TRUTH_AND_ENGINES = f"""{_VERIFIED}, {_lines_ctes("verified")},
    truth AS (
        SELECT delivery_id,
            row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) AS engine_ordinal,
            CASE WHEN regexp_full_match(tokens[1], '{_NUMBER}') THEN tokens[1]::DOUBLE END AS rul
        FROM lines WHERE file_name = 'rul.txt'),
    engines AS (
        SELECT delivery_id, tokens[1]::BIGINT AS unit_number, max(tokens[2]::BIGINT) AS last_cycle
        FROM lines WHERE file_name = 'test.txt' AND {_HAS_KEYS} GROUP BY ALL),
    agreement AS (
        SELECT delivery_id,
            (SELECT count(*) FROM engines e WHERE e.delivery_id = v.delivery_id) AS test_engines,
            (SELECT count(*) FROM truth t WHERE t.delivery_id = v.delivery_id) AS truth_rows
        FROM verified v WHERE file_name IN ('test.txt', 'rul.txt')
        GROUP BY delivery_id HAVING count(*) = 2)"""

FILE_FINGERPRINTS = """
    SELECT file_id, delivery_id, file_name, strlen(file_text) AS size_bytes,
        sha256(file_text) AS sha256,
        CASE WHEN expected_sha256 IS NULL THEN 'unlisted' WHEN file_text IS NULL THEN 'failed'
            WHEN sha256(file_text) = expected_sha256 THEN 'match' ELSE 'mismatch' END AS status
    FROM raw_files LEFT JOIN file_manifest USING (delivery_id, file_name)"""

ACQUIRE_DELIVERIES = f"""WITH {_VERIFIED},
    listed AS (
        SELECT delivery_id, file_name, count(file_id) AS copies,
            count(file_id) FILTER (sha256(file_text) IS DISTINCT FROM expected_sha256) AS rejected
        FROM file_manifest LEFT JOIN raw_files USING (delivery_id, file_name) GROUP BY ALL)
    SELECT delivery_id, file_name,
        CASE WHEN file_id IS NOT NULL THEN 'verified' WHEN copies = 0 THEN 'missing'
            ELSE 'corrupt' END AS status,
        file_id, origin, strlen(file_text) AS size_bytes, rejected AS rejected_copies,
        bool_and(file_id IS NOT NULL) OVER (PARTITION BY delivery_id) AS published
    FROM listed LEFT JOIN verified USING (delivery_id, file_name)"""

LOAD_DELIVERIES = f"""WITH {_VERIFIED}, {_lines_ctes("verified")},
    complete AS (
        SELECT delivery_id FROM verified WHERE file_name IN ('train.txt', 'test.txt', 'rul.txt')
        GROUP BY delivery_id HAVING count(*) = 3),
    checked AS (
        SELECT delivery_id, file_name, try_cast(tokens[1] AS BIGINT) AS engine,
            CASE WHEN file_name = 'rul.txt' THEN regexp_full_match(tokens[1], '{_NUMBER}')
                ELSE {_IS_VALID_READING} END AS valid
        FROM lines WHERE file_name IN ('train.txt', 'test.txt', 'rul.txt')),
    counts AS (
        SELECT delivery_id,
            count(*) FILTER (valid AND file_name = 'train.txt') AS train_rows,
            count(DISTINCT engine) FILTER (valid AND file_name = 'train.txt') AS train_engines,
            count(*) FILTER (valid AND file_name = 'test.txt') AS test_rows,
            count(DISTINCT engine) FILTER (valid AND file_name = 'test.txt') AS test_engines,
            count(*) FILTER (valid AND file_name = 'rul.txt') AS truth_rows,
            count(*) FILTER (NOT valid) AS bad_lines
        FROM complete LEFT JOIN checked USING (delivery_id) GROUP BY delivery_id)
    SELECT delivery_id,
        CASE WHEN bad_lines IS NULL THEN 'unverified' WHEN bad_lines > 0 THEN 'bad_lines'
            WHEN test_engines <> truth_rows THEN 'truth_mismatch' ELSE 'loaded' END AS status,
        train_rows, train_engines, test_rows, test_engines, truth_rows, bad_lines
    FROM (SELECT DISTINCT delivery_id FROM file_manifest) LEFT JOIN counts USING (delivery_id)"""

_TYPED_MEASUREMENTS = ", ".join(
    f"nullif(good[{position}], 'NaN')::DOUBLE AS {name}"
    for position, name in enumerate(MEASUREMENTS, start=3)
)

READ_TRAJECTORIES = f"""WITH {_lines_ctes("raw_files")},
    checked AS (
        SELECT *, CASE WHEN {_IS_VALID_READING} THEN tokens END AS good
        FROM lines WHERE file_name IN ('train.txt', 'test.txt'))
    SELECT file_id, line_no, len(tokens)::INT AS token_count,
        CASE WHEN len(tokens) <> 26 THEN 'width' WHEN good IS NULL THEN 'value' END AS problem,
        good[1]::BIGINT AS unit_number, good[2]::BIGINT AS time_in_cycles, {_TYPED_MEASUREMENTS}
    FROM checked"""

READ_TRUTH = f"WITH {_TRUTH_AND_ENGINES} SELECT * FROM truth"

TRUTH_COUNT_CHECK = f"""WITH {_TRUTH_AND_ENGINES}
    SELECT *, test_engines = truth_rows AS counts_agree FROM agreement"""

ATTACH_TRUTH_BY_POSITION = f"""WITH {_TRUTH_AND_ENGINES},
    placed AS (
        SELECT *,
            row_number() OVER (PARTITION BY delivery_id ORDER BY unit_number) AS engine_ordinal
        FROM engines)
    SELECT delivery_id, unit_number, engine_ordinal, last_cycle, rul
    FROM placed JOIN truth USING (delivery_id, engine_ordinal) JOIN agreement USING (delivery_id)
    WHERE test_engines = truth_rows"""
