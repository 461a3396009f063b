-- Per request and facet: components that meet all conditions, fail this one, and fail only this one.
WITH p AS ({component_pairs}),
f AS (
  SELECT request_id, [
    COALESCE(rsize, '') <> '' AND NOT COALESCE(size IN (ns, ns || '"', '"' || ns || '"'), FALSE),
    COALESCE(rvt, '') <> '' AND NOT COALESCE(item ILIKE '%' || rvt || '%', FALSE) AND NOT COALESCE(component_type ILIKE '%' || rvt || '%', FALSE),
    COALESCE(pn, 0) <> 0 AND NOT COALESCE(digits = pn, FALSE),
    COALESCE(rmat, '') <> '' AND NOT COALESCE(lower(body_material) = lower(rmat), FALSE),
    COALESCE(rseat, '') <> '' AND NOT COALESCE(lower(seat_material) = lower(rseat), FALSE),
    COALESCE(rconn, '') <> '' AND NOT COALESCE(lower(connection_type) = lower(rconn), FALSE)
      AND NOT COALESCE(lower(end_connection) = lower(rconn), FALSE) AND NOT COALESCE(lower(body_style) = lower(rconn), FALSE)] AS fails
  FROM p),
n AS (SELECT request_id, fails, len(list_filter(fails, lambda x: x)) AS failed FROM f),
names AS (SELECT unnest(['size', 'valve_type', 'pressure_class', 'material', 'seat_material', 'end_connection']) AS facet, unnest(range(1, 7)) AS i)
SELECT r.request_id, facet, count(n.failed) FILTER (n.failed = 0) AS matched,
  count(n.failed) FILTER (n.fails[i]) AS removed, count(n.failed) FILTER (n.fails[i] AND n.failed = 1) AS removed_alone
FROM search_requests r CROSS JOIN names LEFT JOIN n ON n.request_id = r.request_id GROUP BY r.request_id, facet
