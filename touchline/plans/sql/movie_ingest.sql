-- Movies table: accepted responses upserted by title, the largest seq winning.
WITH v AS (
  SELECT seq, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS body
  FROM movie_responses
), f AS (
  SELECT seq, json_extract_string(body, '$.Title') AS title, json_extract_string(body, '$.Released') AS released,
         json_extract_string(body, '$.imdbRating') AS rating, json_extract_string(body, '$.Response') AS response
  FROM v WHERE body IS NOT NULL
), ok AS (
  SELECT * FROM f
  WHERE response = 'True' AND coalesce(title, '') <> ''
    AND regexp_full_match(released, '[0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
    AND try_strptime(released, '%d %b %Y') IS NOT NULL
    AND regexp_full_match(rating, '[0-9]+(\.[0-9]+)?')
)
SELECT title AS movie_name, CAST(strptime(released, '%d %b %Y') AS DATE) AS release_date,
       CAST(rating AS DOUBLE) AS movie_rating, seq AS source_seq
FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY seq DESC) AS rn FROM ok)
WHERE rn = 1
