-- One row per resolved state with its sorted distinct districts; the subquery is facility_regions.
SELECT state, list_sort(list(DISTINCT district)) AS districts, CAST(count(DISTINCT district) AS INTEGER) AS n_districts
FROM ({facility_regions}) WHERE source <> 'none' GROUP BY state ORDER BY state
