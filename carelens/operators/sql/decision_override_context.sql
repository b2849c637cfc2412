WITH decided AS (SELECT DISTINCT ON (action_id) * FROM review_decisions),
made AS (SELECT DISTINCT ON (action_id) * FROM planner_actions WHERE action_type = 'override')
SELECT d.action_id, d.unique_id, d.decision, d.reviewed_at, d.leverage_score,
       first(m.action_id ORDER BY m.created_at DESC, m.action_id) AS override_action_id,
       first(m.override_trust_level ORDER BY m.created_at DESC, m.action_id) AS override_trust_level,
       max(m.created_at) AS override_at, count(m.action_id) AS n_overrides
FROM decided d LEFT JOIN made m ON m.unique_id = d.unique_id AND m.created_at <= d.reviewed_at
GROUP BY ALL
