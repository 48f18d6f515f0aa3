-- uses: visitors_by_hour
SELECT lpad(CAST(h.hr AS VARCHAR), 2, '0') AS hr, coalesce(v.uv_ct, 0) AS uv, coalesce(v.pv_ct, 0) AS pv,
  coalesce(v.new_uv, 0) AS new_uv
FROM range(24) h(hr) LEFT JOIN visitors_by_hour v ON v.hr = h.hr
