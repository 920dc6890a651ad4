-- Measures by golden region and tier, each aggregated at its own grain.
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
    LEFT JOIN terr ON terr.territory_id = upper(trim(m.territory_id))),
rx AS (SELECT DISTINCT prescription_id, hcp_id, product, prescription_date, quantity, copay_amount FROM prescriptions),
ids AS (SELECT DISTINCT hcp_id FROM prescribers WHERE hcp_id IS NOT NULL),
clean AS (
    SELECT rx.prescription_id, rx.hcp_id, pm.canon AS product, rx.prescription_date, rx.quantity, rx.copay_amount
    FROM rx JOIN ids ON ids.hcp_id = trim(rx.hcp_id)
    LEFT JOIN product_map pm ON pm.raw = lower(trim(rx.product))
    WHERE trim(rx.hcp_id) <> '' AND rx.quantity BETWEEN 1 AND 60),
cnotes AS (
    SELECT n.note_id, n.doc_type, n.hcp_id, r.canon AS region, n.note_date, n.note_text,
           g.hcp_id IS NULL AS orphan_or_missing, g.tier, g.region AS territory_region
    FROM (SELECT DISTINCT note_id, doc_type, hcp_id, region, note_date, note_text FROM field_notes WHERE note_text IS NOT NULL AND NOT regexp_matches(note_text, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}\x{202F}\x{205F}\x{2028}\x{2029}\x{1680}\x{0085}\x{001C}-\x{001F}]*$')) n
    LEFT JOIN region_map r ON r.raw = lower(trim(n.region))
    LEFT JOIN golden g ON g.hcp_id = n.hcp_id),
p AS (SELECT region, tier, count(*) AS prescribers FROM golden GROUP BY ALL),
f AS (SELECT g.region, g.tier, count(*) AS rx_count, sum(c.quantity) AS units, sum(c.copay_amount) AS copay_total
      FROM clean c JOIN golden g ON g.hcp_id = c.hcp_id GROUP BY ALL),
n AS (SELECT g.region, g.tier, count(DISTINCT c.note_id) AS notes FROM cnotes c JOIN golden g ON g.hcp_id = c.hcp_id GROUP BY ALL),
pt AS (SELECT d.region, d.tier, sum(t.addressable_patients) AS patients
       FROM (SELECT DISTINCT region, tier, territory_id FROM golden) d JOIN territories t ON t.territory_id = d.territory_id GROUP BY ALL)
SELECT p.region, p.tier, p.prescribers, coalesce(f.rx_count, 0) AS rx_count, coalesce(f.units, 0)::BIGINT AS units,
       coalesce(f.copay_total, 0)::DECIMAL(20,2) AS copay_total, coalesce(n.notes, 0) AS notes, coalesce(pt.patients, 0)::BIGINT AS patients
FROM p
LEFT JOIN f ON f.region IS NOT DISTINCT FROM p.region AND f.tier IS NOT DISTINCT FROM p.tier
LEFT JOIN n ON n.region IS NOT DISTINCT FROM p.region AND n.tier IS NOT DISTINCT FROM p.tier
LEFT JOIN pt ON pt.region IS NOT DISTINCT FROM p.region AND pt.tier IS NOT DISTINCT FROM p.tier
