SELECT s.id AS sku_id, s.sku_name, s.price, s.spu_id, p.spu_name, s.tm_id, t.tm_name,
  s.category3_id, c.name AS category3_name
FROM dim_sku s
LEFT JOIN dim_spu p ON p.id = s.spu_id
LEFT JOIN dim_trademark t ON t.id = s.tm_id
LEFT JOIN dim_category3 c ON c.id = s.category3_id
