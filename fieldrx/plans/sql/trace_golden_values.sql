-- Source of each golden attribute, with the other standardised values its sources gave.
WITH country_map(raw, canon) AS (VALUES ('denmark','DK'),('dk','DK'),('danmark','DK'),('sweden','SE'),('se','SE'),
    ('sverige','SE'),('norway','NO'),('no','NO'),('norge','NO'),('finland','FI'),('fi','FI'),('suomi','FI')),
tier_map(raw, canon) AS (VALUES ('a','Tier 1'),('tier 1','Tier 1'),('tier1','Tier 1'),('1','Tier 1'),
    ('b','Tier 2'),('tier 2','Tier 2'),('tier2','Tier 2'),('2','Tier 2'),
    ('c','Tier 3'),('tier 3','Tier 3'),('tier3','Tier 3'),('3','Tier 3')),
priority_map(raw, canon) AS (VALUES ('high','High'),('medium','Medium'),('med','Medium'),('low','Low')),
master AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY hcp_id ORDER BY onboarded_date, loaded_at DESC,
               hcp_full_name, email, specialty, country, territory_id, hcp_tier) AS rn
        FROM prescribers) WHERE rn = 1),
claims AS (
    SELECT hcp_id, 'specialty' AS attribute, specialty AS v FROM prescribers
    UNION SELECT hcp_id, 'country', c.canon FROM prescribers p JOIN country_map c ON c.raw = lower(trim(p.country))
    UNION SELECT hcp_id, 'territory_id', upper(trim(territory_id)) FROM prescribers
    UNION SELECT hcp_id, 'tier', t.canon FROM prescribers p JOIN tier_map t ON t.raw = lower(trim(p.hcp_tier))
    UNION SELECT hcp_id, 'tier', t.canon FROM targeting g JOIN tier_map t ON t.raw = lower(trim(g.hcp_tier))
    UNION SELECT hcp_id, 'priority', p.canon FROM targeting g JOIN priority_map p ON p.raw = lower(trim(g.priority))),
chosen AS (
    SELECT hcp_id, 'specialty' AS attribute, specialty AS value, 'prescribers' AS source_table, specialty AS raw_value FROM master
    UNION ALL SELECT hcp_id, 'country', c.canon, 'prescribers', country FROM master LEFT JOIN country_map c ON c.raw = lower(trim(country))
    UNION ALL SELECT hcp_id, 'territory_id', upper(trim(territory_id)), 'prescribers', territory_id FROM master
    UNION ALL SELECT m.hcp_id, 'tier', coalesce(t.canon, mt.canon), CASE WHEN t.canon IS NULL THEN 'master' ELSE 'targeting' END,
                     CASE WHEN t.canon IS NULL THEN m.hcp_tier ELSE g.hcp_tier END
              FROM master m LEFT JOIN targeting g ON g.hcp_id = m.hcp_id
              LEFT JOIN tier_map t ON t.raw = lower(trim(g.hcp_tier)) LEFT JOIN tier_map mt ON mt.raw = lower(trim(m.hcp_tier))
    UNION ALL SELECT m.hcp_id, 'priority', p.canon, 'targeting', g.priority
              FROM master m LEFT JOIN targeting g ON g.hcp_id = m.hcp_id LEFT JOIN priority_map p ON p.raw = lower(trim(g.priority)))
SELECT c.hcp_id, c.attribute, c.value, CASE WHEN c.value IS NOT NULL THEN c.source_table END AS source_table,
       CASE WHEN c.value IS NOT NULL THEN c.raw_value END AS raw_value,
       coalesce((SELECT list(o.v ORDER BY o.v) FROM claims o WHERE o.hcp_id = c.hcp_id AND o.attribute = c.attribute
                 AND o.v IS NOT NULL AND o.v IS DISTINCT FROM c.value), []) AS other_values
FROM chosen c
