-- Events before onboarding and note regions that disagree with the prescriber's territory.
SELECT c.*, CASE WHEN c.checked > 0 THEN c.failed / c.checked END AS fail_rate
FROM (
WITH country_map(raw, canon) AS (VALUES ('denmark','DK'),('dk','DK'),('danmark','DK'),('sweden','SE'),('se','SE'),
    ('sverige','SE'),('norway','NO'),('no','NO'),('norge','NO'),('finland','FI'),('fi','FI'),('suomi','FI')),
tier_map(raw, canon) AS (VALUES ('a','Tier 1'),('tier 1','Tier 1'),('tier1','Tier 1'),('1','Tier 1'),
    ('b','Tier 2'),('tier 2','Tier 2'),('tier2','Tier 2'),('2','Tier 2'),
    ('c','Tier 3'),('tier 3','Tier 3'),('tier3','Tier 3'),('3','Tier 3')),
priority_map(raw, canon) AS (VALUES ('high','High'),('medium','Medium'),('med','Medium'),('low','Low')),
region_map(raw, canon) AS (VALUES ('nordics','Nordics'),('dach','DACH'),('benelux','Benelux'),('iberia','Iberia'),
    ('uk & ireland','UK & Ireland')),
product_map(raw, canon) AS (VALUES ('glytrava','Glytrava'),('semavex','Semavex'),('oralyn','Oralyn'),('lirafit','Lirafit'),
    ('basalin','Basalin'),('rapidose','Rapidose'),('degluron','Degluron'),('somavita','Somavita')),
master AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY hcp_id ORDER BY onboarded_date, loaded_at DESC,
               hcp_full_name, email, specialty, country, territory_id, hcp_tier) AS rn
        FROM prescribers) WHERE rn = 1),
terr AS (SELECT t.territory_id, r.canon AS region FROM territories t LEFT JOIN region_map r ON lower(trim(t.region)) = r.raw),
tgt AS (SELECT t.hcp_id, p.canon AS priority, tm.canon AS target_tier, t.digital_engagement_score
        FROM targeting t LEFT JOIN priority_map p ON lower(trim(t.priority)) = p.raw
        LEFT JOIN tier_map tm ON lower(trim(t.hcp_tier)) = tm.raw),
golden AS (
    SELECT m.hcp_id, regexp_replace(trim(m.hcp_full_name), '\s+', ' ', 'g') AS hcp_full_name, lower(trim(m.email)) AS email,
           m.specialty, c.canon AS country, upper(trim(m.territory_id)) AS territory_id, terr.region,
           coalesce(tgt.target_tier, mt.canon) AS tier, coalesce(tgt.target_tier <> mt.canon, false) AS tier_conflict,
           tgt.priority, tgt.digital_engagement_score, m.onboarded_date, tgt.hcp_id IS NOT NULL AS in_targeting
    FROM master m
    LEFT JOIN country_map c ON lower(trim(m.country)) = c.raw
    LEFT JOIN tier_map mt ON lower(trim(m.hcp_tier)) = mt.raw
    LEFT JOIN tgt ON tgt.hcp_id = m.hcp_id
    LEFT JOIN terr ON terr.territory_id = upper(trim(m.territory_id)))
SELECT 'prescriptions' AS table_name, 'consistency' AS rule, 'prescription_date' AS column_name, count(*) AS checked,
       count(*) FILTER (WHERE p.prescription_date < g.onboarded_date) AS failed
FROM prescriptions p JOIN golden g ON g.hcp_id = p.hcp_id
UNION ALL SELECT 'field_notes', 'consistency', 'note_date', count(*), count(*) FILTER (WHERE n.note_date < g.onboarded_date)
FROM field_notes n JOIN golden g ON g.hcp_id = n.hcp_id
UNION ALL SELECT 'field_notes', 'consistency', 'region', count(*), count(*) FILTER (WHERE r.canon <> g.region)
FROM field_notes n JOIN golden g ON g.hcp_id = n.hcp_id JOIN region_map r ON r.raw = lower(trim(n.region))
WHERE g.region IS NOT NULL
) c
