"""DuckDB reference queries for the corpus job results that plain SQL can express. Used by tests to verify the jobs."""

# The columns of katz_scores that do not depend on discounting. The held_out_ids table lists the held-out texts.
UNIGRAM_BASELINE_SQL = r"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out_ids) AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
GROUP BY doc_id, held_out, n
"""

# The minimum set of documents that benchmark_contamination must flag.
VERBATIM_LEAKS_SQL = """
SELECT DISTINCT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)
"""
