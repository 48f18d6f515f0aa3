-- uses: keyword_search_stats, keyword_product_stats
SELECT keyword, ct, source, stt, edt FROM keyword_search_stats
UNION ALL SELECT keyword, ct, source, stt, edt FROM keyword_product_stats
