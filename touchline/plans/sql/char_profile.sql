-- Per document: each distinct character in code-point order followed by its count.
WITH c AS (
  SELECT doc_id, ch, count(*) AS n
  FROM (SELECT doc_id, unnest(string_split(text, '')) AS ch FROM documents WHERE text <> '')
  GROUP BY 1, 2
), p AS (SELECT doc_id, string_agg(ch || CAST(n AS VARCHAR), '' ORDER BY ch) AS profile FROM c GROUP BY 1)
SELECT d.doc_id, CASE WHEN d.text IS NULL THEN NULL WHEN d.text = '' THEN '' ELSE p.profile END AS profile
FROM documents d LEFT JOIN p USING (doc_id)
