-- Newest decision per facility id (ties: smallest action_id) and its number of distinct decisions.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY reviewed_at DESC, action_id) AS rn
  FROM review_decisions
), counts AS (
  SELECT unique_id, count(DISTINCT action_id) AS n_decisions FROM review_decisions GROUP BY unique_id
)
SELECT r.unique_id, r.action_id, r.decision, r.reviewer, r.reviewed_at, c.n_decisions
FROM ranked r JOIN counts c USING (unique_id) WHERE r.rn = 1
