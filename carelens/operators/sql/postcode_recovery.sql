-- Per unrecognised raw state: rows, rows recovered by postcode, rows unplaced; the subquery is facility_regions.
WITH fr AS ({facility_regions})
SELECT raw_state, count(*) AS n_rows,
       count(*) FILTER (WHERE source = 'postcode') AS n_recovered,
       count(*) FILTER (WHERE source = 'none') AS n_unplaced
FROM fr
WHERE raw_state NOT IN (SELECT raw_state FROM ({state_normalization}) WHERE canonical_state IS NOT NULL AND raw_state IS NOT NULL)
   OR raw_state IS NULL
GROUP BY raw_state
