-- Scored search: filter, keep the 3k newest ids, score, rank, first k.
WITH p AS ({component_pairs}),
f AS (
  SELECT * FROM p WHERE
    (COALESCE(rsize, '') = '' OR size IN (ns, ns || '"', '"' || ns || '"'))
    AND (COALESCE(rvt, '') = '' OR item ILIKE '%' || rvt || '%' OR component_type ILIKE '%' || rvt || '%')
    AND (COALESCE(pn, 0) = 0 OR COALESCE(digits = pn, FALSE))
    AND (COALESCE(rmat, '') = '' OR COALESCE(lower(body_material) = lower(rmat), FALSE))
    AND (COALESCE(rseat, '') = '' OR COALESCE(lower(seat_material) = lower(rseat), FALSE))
    AND (COALESCE(rconn, '') = '' OR COALESCE(lower(connection_type) = lower(rconn), FALSE)
         OR COALESCE(lower(end_connection) = lower(rconn), FALSE) OR COALESCE(lower(body_style) = lower(rconn), FALSE))),
cap AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY id DESC, source_table ASC) AS by_id FROM f),
s AS (
  SELECT request_id, k, source_table, id,
    (CASE WHEN COALESCE(rsize, '') = '' OR cns = ns THEN 0.4::DOUBLE ELSE 0.0::DOUBLE END)
      + (CASE WHEN t_ok THEN 0.3::DOUBLE ELSE 0.0::DOUBLE END) + (CASE WHEN p_ok THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END)
      + (CASE WHEN m_ok THEN 0.1::DOUBLE ELSE 0.0::DOUBLE END) + (CASE WHEN c_ok THEN 0.05::DOUBLE ELSE 0.0::DOUBLE END) AS total
  FROM cap WHERE by_id <= 3 * k),
rk AS (
  SELECT request_id, k, source_table, id, round(total, 2) AS score,
    CAST(CASE WHEN total >= 0.9 THEN 1 WHEN total >= 0.7 THEN 2 WHEN total >= 0.5 THEN 3 ELSE 4 END AS INTEGER) AS tier,
    row_number() OVER (PARTITION BY request_id ORDER BY round(total, 2) DESC, id DESC, source_table ASC) AS rank
  FROM s)
SELECT request_id, source_table, id, CAST(rank AS INTEGER) AS rank, score, tier FROM rk WHERE rank <= k
