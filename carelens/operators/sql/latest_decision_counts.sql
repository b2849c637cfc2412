-- Facility rows counted by their id's latest review decision, or 'unreviewed' when it has none.
WITH latest AS (
  SELECT unique_id, decision FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY reviewed_at DESC, action_id) AS rn
    FROM review_decisions) WHERE rn = 1
)
SELECT coalesce(l.decision, 'unreviewed') AS latest_decision, count(*) AS n_records
FROM facilities f LEFT JOIN latest l USING (unique_id)
GROUP BY 1
