-- Seat-material key spellings per source table.
WITH c AS (SELECT source_table, CASE WHEN json_valid(tech_specs) THEN tech_specs END AS ts FROM component_specs),
k AS (SELECT source_table, json_keys(ts) AS keys FROM c WHERE json_type(ts) = 'OBJECT')
SELECT source_table, count(*) AS total,
  count(*) FILTER (WHERE list_contains(keys, 'seat_material')) AS with_snake,
  count(*) FILTER (WHERE list_contains(keys, 'seatMaterial')) AS with_camel,
  count(*) FILTER (WHERE list_contains(keys, 'seat_material') OR list_contains(keys, 'seatMaterial')) AS with_any
FROM k GROUP BY source_table
