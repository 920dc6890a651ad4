-- Distinct active principal-to-territory pairs; a grant without a territory covers all of them.
WITH active AS (
    SELECT lower(trim(principal)) AS principal, lower(trim(role)) AS role, upper(trim(territory_id)) AS territory_id
    FROM access_grants
    WHERE revoked_at IS NULL OR revoked_at > TIMESTAMPTZ '2026-06-30 23:59:59.999999+00'),
expanded AS (
    SELECT a.principal, a.role, a.territory_id FROM active a WHERE a.territory_id IS NOT NULL
    UNION ALL
    SELECT a.principal, a.role, t.territory_id FROM active a, territories t WHERE a.territory_id IS NULL)
SELECT e.principal, e.territory_id, min(e.role) AS role, count(*) AS n_grants,
       bool_or(t.territory_id IS NOT NULL) AS known_territory
FROM expanded e LEFT JOIN (SELECT DISTINCT territory_id FROM territories) t ON t.territory_id = e.territory_id
GROUP BY e.principal, e.territory_id
