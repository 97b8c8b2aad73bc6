-- The words left after removing every 50-word window that an earlier document holds, by listing all windows.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
        unnest(list_transform(range(1, len(words) - 48), lambda i: array_to_string(words[i:i + 49], ' '))) AS wording
    FROM texts
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY wording)
), places AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM texts
), kept AS (
    SELECT p.doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places p ASOF LEFT JOIN repeats r ON p.doc_id = r.doc_id AND p.place >= r.start
    WHERE r.start IS NULL OR p.place >= r.start + 50
    GROUP BY p.doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept.text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
