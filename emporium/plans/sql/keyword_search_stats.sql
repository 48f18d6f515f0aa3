-- uses: page_log
WITH phrases AS (
  SELECT ts, regexp_replace(lower(item), '(\p{Han}+)', ' \1 ', 'g') AS spaced
  FROM page_log WHERE page_id = 'good_list' AND item IS NOT NULL AND ts IS NOT NULL
), toks AS (
  SELECT ts, unnest(regexp_extract_all(spaced, '[\p{L}\p{N}]+')) AS keyword FROM phrases
)
SELECT keyword, count(*) AS ct, 'SEARCH' AS source,
  make_timestamp(CAST(floor(ts / 10000) * 10000 AS BIGINT) * 1000) AS stt,
  make_timestamp(CAST(floor(ts / 10000) * 10000 + 10000 AS BIGINT) * 1000) AS edt
FROM toks GROUP BY keyword, 4, 5
