-- uses: keyword_stats_all
SELECT CAST(row_number() OVER (ORDER BY ct DESC, keyword ASC) AS INTEGER) AS rank, keyword, ct, score
FROM (SELECT keyword, CAST(sum(ct) AS BIGINT) AS ct,
        CAST(sum(ct * CASE source WHEN 'SEARCH' THEN 10 WHEN 'ORDER' THEN 3 WHEN 'CART' THEN 2 WHEN 'CLICK' THEN 1 ELSE 0 END) AS BIGINT) AS score
      FROM keyword_stats_all WHERE CAST(stt + INTERVAL 8 HOUR AS DATE) = DATE '2024-03-08' GROUP BY keyword)
ORDER BY rank LIMIT 20
