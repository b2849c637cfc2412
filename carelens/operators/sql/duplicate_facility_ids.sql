-- Facility ids on two or more rows, with the number of distinct whole rows among them.
WITH whole AS (SELECT *, count(*) AS _n FROM facilities GROUP BY ALL),
per_id AS (SELECT unique_id, sum(_n) AS n_rows, count(*) AS n_distinct_rows FROM whole GROUP BY unique_id)
SELECT unique_id, CAST(n_rows AS BIGINT) AS n_rows, n_distinct_rows, n_distinct_rows = 1 AS exact_copies
FROM per_id WHERE n_rows >= 2
