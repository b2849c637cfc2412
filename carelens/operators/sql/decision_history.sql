-- Stored decisions of every facility id of the facilities table, one per action_id, newest first.
SELECT DISTINCT d.action_id, d.unique_id, d.reviewer, d.decision, d.note, d.leverage_score, d.reviewed_at
FROM review_decisions d
WHERE d.unique_id IN (SELECT unique_id FROM facilities)
ORDER BY d.reviewed_at DESC, d.action_id
