-- Row counts of the two derived tables (one trust row per facility row; nine desert rows per raw region) and the logs.
SELECT 'facility_trust' AS table_name, count(*) AS n_rows FROM facilities
UNION ALL
SELECT 'district_desert', 9 * count(*) FROM (SELECT DISTINCT address_stateOrRegion, address_city FROM facilities)
UNION ALL
SELECT 'planner_actions', count(*) FROM planner_actions
UNION ALL
SELECT 'review_decisions', count(*) FROM review_decisions
