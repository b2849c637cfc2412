-- Stored notes and overrides of every facility id of the facilities table, one per action_id, newest first.
SELECT DISTINCT a.action_id, a.unique_id, a.action_type, a.note_text, a.override_trust_level, a.planner_name, a.created_at
FROM planner_actions a
WHERE a.unique_id IN (SELECT unique_id FROM facilities)
ORDER BY a.created_at DESC, a.action_id
