-- Every distinct decision request with defaults filled, its ordered error codes and whether it is accepted.
WITH r AS (SELECT DISTINCT * FROM decision_requests),
checked AS (
  SELECT *, list_filter([
      CASE WHEN decision IS NULL OR decision NOT IN ('confirmed_issue', 'looks_fine', 'needs_field_check', 'corrected') THEN 'bad_decision' END,
      CASE WHEN length(note) > 2000 THEN 'note_too_long' END,
      CASE WHEN leverage_score IS NULL THEN 'missing_leverage' END,
      CASE WHEN leverage_score < 0 THEN 'negative_leverage' END,
      CASE WHEN length(reviewer) > 200 THEN 'reviewer_too_long' END,
      CASE WHEN unique_id IS NULL THEN 'missing_facility' END], lambda x: x IS NOT NULL) AS errors
  FROM r
)
SELECT request_id, unique_id, coalesce(reviewer, 'Anonymous reviewer') AS reviewer, decision,
       coalesce(note, '') AS note, CAST(leverage_score AS BIGINT) AS leverage_score, submitted_at,
       len(errors) = 0 AS accepted, errors
FROM checked
