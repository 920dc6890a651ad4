-- Top five golden prescribers per territory by priority, tier, decline, engagement, id.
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
sums AS (
    SELECT hcp_id,
           coalesce(sum(quantity) FILTER (WHERE prescription_date BETWEEN DATE '2026-04-02' AND DATE '2026-06-30'), 0)::BIGINT AS units_recent,
           coalesce(sum(quantity) FILTER (WHERE prescription_date BETWEEN DATE '2026-01-02' AND DATE '2026-04-01'), 0)::BIGINT AS units_prior,
           count(*) FILTER (WHERE prescription_date BETWEEN DATE '2026-04-02' AND DATE '2026-06-30') AS rx_recent,
           count(*) FILTER (WHERE prescription_date BETWEEN DATE '2026-01-02' AND DATE '2026-04-01') AS rx_prior
    FROM clean GROUP BY hcp_id),
trend AS (
    SELECT g.hcp_id, coalesce(s.units_recent, 0) AS units_recent, coalesce(s.units_prior, 0) AS units_prior,
           coalesce(s.rx_recent, 0) AS rx_recent, coalesce(s.rx_prior, 0) AS rx_prior,
           CASE WHEN coalesce(s.units_prior, 0) <> 0 THEN 100.0 * (s.units_recent - s.units_prior) / s.units_prior END AS pct_change,
           CASE WHEN coalesce(s.units_recent, 0) < coalesce(s.units_prior, 0) THEN 'down'
                WHEN coalesce(s.units_recent, 0) > coalesce(s.units_prior, 0) THEN 'up' ELSE 'flat' END AS trend
    FROM golden g LEFT JOIN sums s ON s.hcp_id = g.hcp_id),
c AS (SELECT g.territory_id, g.hcp_id, g.priority, g.tier, g.digital_engagement_score,
             t.units_prior - t.units_recent AS decline
      FROM golden g LEFT JOIN trend t ON t.hcp_id = g.hcp_id WHERE g.territory_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY territory_id ORDER BY
        CASE priority WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 3 ELSE 4 END,
        CASE tier WHEN 'Tier 1' THEN 1 WHEN 'Tier 2' THEN 2 WHEN 'Tier 3' THEN 3 ELSE 4 END,
        decline DESC NULLS LAST, digital_engagement_score DESC NULLS LAST, hcp_id) AS call_rank FROM c)
SELECT territory_id, call_rank, hcp_id, priority, tier, decline FROM r WHERE call_rank <= 5
