-- uses: product_stats
WITH toks AS (
  SELECT stt, edt, click_ct, cart_ct, order_ct,
    unnest(regexp_extract_all(regexp_replace(lower(spu_name), '(\p{Han}+)', ' \1 ', 'g'), '[\p{L}\p{N}]+')) AS keyword
  FROM product_stats WHERE spu_name IS NOT NULL
)
SELECT keyword, click_ct AS ct, 'CLICK' AS source, stt, edt FROM toks WHERE click_ct > 0
UNION ALL SELECT keyword, cart_ct, 'CART', stt, edt FROM toks WHERE cart_ct > 0
UNION ALL SELECT keyword, order_ct, 'ORDER', stt, edt FROM toks WHERE order_ct > 0
