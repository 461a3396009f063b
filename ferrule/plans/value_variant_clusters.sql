-- Spelling variants of materials and connections grouped into named buckets.
WITH m AS (SELECT DISTINCT lower(body_material) AS v FROM catalog_specs WHERE body_material IS NOT NULL),
mb AS (SELECT 'material' AS facet, v, CASE
    WHEN v LIKE '%stainless%' OR v IN ('ss', 's.s.') OR v LIKE '%316%' OR v LIKE '%304%' THEN 'stainless_steel'
    WHEN v LIKE '%carbon%' AND v LIKE '%steel%' THEN 'carbon_steel'
    WHEN v LIKE '%forged%' AND v LIKE '%steel%' THEN 'carbon_steel'
    WHEN v IN ('cs', 'c.s.') THEN 'carbon_steel'
    WHEN v LIKE '%brass%' THEN 'brass'
    WHEN v LIKE '%bronze%' THEN 'bronze'
    WHEN (v LIKE '%cast iron%' OR v LIKE '%ductile iron%') AND v NOT LIKE '%steel%' THEN 'cast_iron'
    WHEN v LIKE '%pvc%' THEN 'plastic'
    WHEN v LIKE '%aluminum%' OR v LIKE '%aluminium%' THEN 'aluminum' END AS bucket FROM m),
c AS (SELECT DISTINCT lower(x) AS v FROM (SELECT end_connection_inlet AS x FROM catalog_specs UNION ALL SELECT end_connection_outlet FROM catalog_specs) WHERE x IS NOT NULL),
cb AS (SELECT 'connection' AS facet, v, CASE
    WHEN v LIKE '%socket%' OR v LIKE '%sw%' THEN 'socket_weld'
    WHEN v LIKE '%threaded%' OR v LIKE '%npt%' OR v LIKE '%thread%' OR v LIKE '%screwed%' THEN 'threaded'
    WHEN v LIKE '%flange%' OR v LIKE '%flg%' THEN 'flanged'
    WHEN v LIKE '%butt%' OR v LIKE '%bwe%' THEN 'butt_weld'
    WHEN v LIKE '%welded%' THEN 'welded' END AS bucket FROM c)
SELECT facet, bucket, list_sort(list(v)) AS variants, count(*) AS variant_count
FROM (SELECT * FROM mb UNION ALL SELECT * FROM cb) WHERE bucket IS NOT NULL GROUP BY facet, bucket
