WITH split AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, place) AS number,
           list_distinct(regexp_extract_all(line, '[^ \t\r]+')) AS words FROM split),
postings AS (SELECT number, len(words) AS size, unnest(words) AS word FROM lines),
repeats AS (
    SELECT DISTINCT later.number FROM postings later JOIN postings earlier USING (word)
    WHERE earlier.number < later.number AND 5 * least(earlier.size, later.size) >= 4 * greatest(earlier.size, later.size)
    GROUP BY later.number, earlier.number, later.size, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))),
rewritten AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (repeats.number IS NULL), '') AS text,
           count(*) FILTER (repeats.number IS NULL AND len(words) > 0) AS kept, count(repeats.number) AS removed
    FROM lines LEFT JOIN repeats ON lines.number = repeats.number GROUP BY doc_id)
SELECT doc_id, rewritten.text, coalesce(kept, 0)::INTEGER AS lines_kept, coalesce(removed, 0)::INTEGER AS lines_removed
FROM documents LEFT JOIN rewritten USING (doc_id)
