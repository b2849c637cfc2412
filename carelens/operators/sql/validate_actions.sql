-- Every distinct planner request with defaults filled, its ordered error codes and whether it is accepted.
WITH r AS (SELECT DISTINCT * FROM action_requests),
known AS (SELECT DISTINCT unique_id FROM facilities),
checked AS (
  SELECT r.*, list_filter([
      CASE WHEN action_type IS NULL OR action_type NOT IN ('note', 'override') THEN 'bad_action_type' END,
      CASE WHEN note_text IS NULL OR length(note_text) < 3 THEN 'note_too_short' END,
      CASE WHEN length(note_text) > 2000 THEN 'note_too_long' END,
      CASE WHEN override_trust_level IS NOT NULL AND override_trust_level NOT IN ('High', 'Medium', 'Low') THEN 'bad_trust_level' END,
      CASE WHEN length(planner_name) > 200 THEN 'planner_name_too_long' END,
      CASE WHEN k.unique_id IS NULL THEN 'unknown_facility' END,
      CASE WHEN action_type = 'override' AND override_trust_level IS NULL THEN 'missing_trust_level' END],
      lambda x: x IS NOT NULL) AS errors
  FROM r LEFT JOIN known k ON k.unique_id = r.unique_id
)
SELECT request_id, unique_id, action_type, note_text, override_trust_level,
       coalesce(planner_name, 'Anonymous planner') AS planner_name, submitted_at,
       len(errors) = 0 AS accepted, errors
FROM checked
