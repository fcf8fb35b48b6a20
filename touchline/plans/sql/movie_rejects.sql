-- Rejected movie responses with the first failing rule.
WITH v AS (
  SELECT seq, lookup_key, body,
         NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS unparseable
  FROM movie_responses
), f AS (
  SELECT *, CASE WHEN NOT unparseable THEN json_extract_string(body, '$.Title') END AS title,
         CASE WHEN NOT unparseable THEN json_extract_string(body, '$.Released') END AS released,
         CASE WHEN NOT unparseable THEN json_extract_string(body, '$.imdbRating') END AS rating,
         CASE WHEN NOT unparseable THEN json_extract_string(body, '$.Response') END AS response
  FROM v
)
SELECT seq, lookup_key,
       CASE WHEN unparseable THEN 'unparseable'
            WHEN coalesce(title, '') = '' THEN 'missing_title'
            WHEN NOT coalesce(regexp_full_match(released, '[0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}'), false)
                 OR try_strptime(released, '%d %b %Y') IS NULL THEN 'bad_release_date'
            WHEN NOT coalesce(regexp_full_match(rating, '[0-9]+(\.[0-9]+)?'), false) THEN 'bad_rating' END AS reason
FROM f
WHERE unparseable OR (coalesce(response, '') = 'True' AND (
        coalesce(title, '') = ''
        OR NOT coalesce(regexp_full_match(released, '[0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}'), false)
        OR try_strptime(released, '%d %b %Y') IS NULL
        OR NOT coalesce(regexp_full_match(rating, '[0-9]+(\.[0-9]+)?'), false)))
