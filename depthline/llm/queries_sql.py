"""Brute-force DuckDB SQL reference implementations of the text queries that do not use a model."""


def _tokenize_sql(pattern: str) -> str:
    lowercased = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"regexp_extract_all(coalesce({lowercased}, ''), '{pattern}')"


def _ngrams_sql(table: str, key: str, ngram_size: int) -> str:
    """Build a subquery with the n-gram `run` of up to `ngram_size` words at each index `i` of `words`."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER in_text" for offset in range(ngram_size)
    )
    return f"""(
        SELECT {key}, i, n_words, concat_ws(' ', {lead_exprs}) AS run
        FROM (SELECT {key}, len(words) AS n_words, unnest(words) AS word,
            unnest(range(len(words))) AS i FROM {table})
        WINDOW in_text AS (PARTITION BY {key} ORDER BY i))"""


_WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

QUALITY_VERDICTS = f"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '{_WHITESPACE_WORD_PATTERN}') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '{_WHITESPACE_WORD_PATTERN}')) AS lines
    FROM documents
), windows AS (
    FROM {_ngrams_sql("split", "doc_id", 5)} WHERE i + 5 <= n_words
), repeats AS (
    SELECT doc_id, count(DISTINCT i + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(5) steps(step)
    GROUP BY doc_id
), checked AS (
    SELECT doc_id, source, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        len(list_filter(words, lambda w: regexp_full_match(w, '[[:punct:]]+'))) AS n_bare_marks,
        len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) AS n_echoes,
        base_failed OR 10 * n_symbols > word_chars OR 2 * n_dup_lines > len(lines)
            OR 5 * n_bare_marks > n_words OR 10 * n_echoes > 3 * n_words AS failed
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS n, count(*) FILTER (failed) AS k
    FROM checked WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT avg(k / n) AS mean, var_samp(k / n) - mean * (1 - mean) * avg(1 / n) AS excess,
        if(excess > 1e-9,
            least(greatest(mean * (1 - mean) * (1 - avg(1 / n)) / excess - 1, 1), 1000),
            1000) AS strength
    FROM hosts
), rates AS (
    SELECT source, (k + mean * strength) / (n + strength) AS host_failure_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, host_failure_rate
FROM checked LEFT JOIN rates USING (source)
"""

DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, {_tokenize_sql(_WHITESPACE_WORD_PATTERN)} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, run AS shingle
    FROM {_ngrams_sql("docs", "doc_id", 4)} WHERE i + 4 <= n_words OR i = 0
), sets AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), entries AS (
    FROM shingles JOIN sets USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, {_tokenize_sql(_ALPHANUMERIC_WORD_PATTERN)} AS words FROM documents
), items AS (
    SELECT item_id, {_tokenize_sql(_ALPHANUMERIC_WORD_PATTERN)} AS words FROM benchmark
), wanted AS (
    SELECT item_id, least(n_words, 10) AS width, run
    FROM {_ngrams_sql("items", "item_id", 10)} WHERE i + 10 <= n_words OR i = 0
), seen AS (
    SELECT doc_id, i, array_to_string(string_split(run, ' ')[:width], ' ') AS run
    FROM {_ngrams_sql("docs", "doc_id", 10)}, (SELECT DISTINCT width FROM wanted)
    WHERE i + width <= n_words
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT *, unnest(range(i, i + width)) AS word FROM seen JOIN wanted USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
