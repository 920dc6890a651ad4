-- Recent against prior units per prescriber and canonical product.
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
rx AS (SELECT DISTINCT prescription_id, hcp_id, product, prescription_date, quantity, copay_amount FROM prescriptions),
ids AS (SELECT DISTINCT hcp_id FROM prescribers WHERE hcp_id IS NOT NULL),
clean AS (
    SELECT rx.prescription_id, rx.hcp_id, pm.canon AS product, rx.prescription_date, rx.quantity, rx.copay_amount
    FROM rx JOIN ids ON ids.hcp_id = trim(rx.hcp_id)
    LEFT JOIN product_map pm ON pm.raw = lower(trim(rx.product))
    WHERE trim(rx.hcp_id) <> '' AND rx.quantity BETWEEN 1 AND 60),
s AS (SELECT hcp_id, product,
             coalesce(sum(quantity) FILTER (WHERE prescription_date BETWEEN DATE '2026-04-02' AND DATE '2026-06-30'), 0)::BIGINT AS units_recent,
             coalesce(sum(quantity) FILTER (WHERE prescription_date BETWEEN DATE '2026-01-02' AND DATE '2026-04-01'), 0)::BIGINT AS units_prior
      FROM clean WHERE product IS NOT NULL AND prescription_date BETWEEN DATE '2026-01-02' AND DATE '2026-06-30'
      GROUP BY 1, 2)
SELECT hcp_id, product, units_recent, units_prior,
       CASE WHEN units_recent < units_prior THEN 'down' WHEN units_recent > units_prior THEN 'up' ELSE 'flat' END AS trend
FROM s
