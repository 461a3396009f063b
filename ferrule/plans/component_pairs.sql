-- Request x component pairs with the weighted score terms (all pairs, no filter).
WITH cu AS ({component_union}),
r AS (
  SELECT request_id, valve_type, size, material, pressure_class, end_connection, seat_material,
    CASE WHEN max_results IS NULL OR max_results <= 0 THEN 10 ELSE LEAST(max_results, 1000) END AS k,
    replace(replace(regexp_replace(size, '^\s+|\s+$', '', 'g'), '"', ''), '''', '') AS s0,
    TRY_CAST(NULLIF(regexp_extract(pressure_class, '(\d+)', 1), '') AS BIGINT) AS pn
  FROM search_requests),
r2 AS (SELECT *, CASE s0 WHEN '1 1/2' THEN '1-1/2' WHEN '1 1/4' THEN '1-1/4' WHEN '2 1/2' THEN '2-1/2' WHEN '3 1/2' THEN '3-1/2' ELSE s0 END AS ns FROM r),
c AS (
  SELECT cu.*,
    replace(replace(regexp_replace(size, '^\s+|\s+$', '', 'g'), '"', ''), '''', '') AS cs0,
    lower(COALESCE(NULLIF(item, ''), NULLIF(component_type, ''), '')) AS p_type,
    TRY_CAST(NULLIF(regexp_extract(COALESCE(NULLIF(pressure_rating, ''), NULLIF(pressure_class, '')), '(\d+)', 1), '') AS BIGINT) AS product_n,
    TRY_CAST(NULLIF(regexp_replace(COALESCE(NULLIF(pressure_rating, ''), NULLIF(pressure_class, '')), '[^0-9]', '', 'g'), '') AS BIGINT) AS digits,
    lower(COALESCE(body_material, '')) AS pm,
    lower(COALESCE(NULLIF(connection_type, ''), NULLIF(end_connection, ''), '')) AS pc
  FROM cu),
c2 AS (SELECT *, CASE cs0 WHEN '1 1/2' THEN '1-1/2' WHEN '1 1/4' THEN '1-1/4' WHEN '2 1/2' THEN '2-1/2' WHEN '3 1/2' THEN '3-1/2' ELSE cs0 END AS cns FROM c),
p AS (
  SELECT r2.request_id, r2.k, r2.ns, r2.pn, r2.valve_type AS rvt, r2.size AS rsize, r2.material AS rmat,
    r2.end_connection AS rconn, r2.seat_material AS rseat, c2.*,
    COALESCE(r2.valve_type, '') = '' OR contains(lower(r2.valve_type), c2.p_type) OR contains(c2.p_type, lower(r2.valve_type)) AS t_ok,
    COALESCE(r2.pn, 0) = 0 OR COALESCE(c2.product_n >= r2.pn, FALSE) AS p_ok,
    COALESCE(r2.material, '') = '' OR contains(lower(r2.material), c2.pm) OR contains(c2.pm, lower(r2.material)) AS m_ok,
    COALESCE(r2.end_connection, '') = '' OR contains(lower(r2.end_connection), c2.pc) OR contains(c2.pc, lower(r2.end_connection)) AS c_ok
  FROM r2, c2)
SELECT * FROM p
