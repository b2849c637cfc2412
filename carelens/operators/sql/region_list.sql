-- Distinct resolved (state, district) pairs of facility_regions, sorted; the subquery is facility_regions.
SELECT DISTINCT state, district FROM ({facility_regions}) WHERE source <> 'none' ORDER BY state, district
