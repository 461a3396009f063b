-- Products per valve type, NULL as its own group.
SELECT valve_type, count(*) AS products FROM catalog_specs GROUP BY valve_type
