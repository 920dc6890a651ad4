-- Failure counts per prescription rule over every arrived row, repeats included.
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
ids AS (SELECT DISTINCT hcp_id FROM prescribers WHERE hcp_id IS NOT NULL),
f AS (SELECT (p.hcp_id IS NULL OR trim(p.hcp_id) = '') AS null_hcp,
             (p.hcp_id IS NOT NULL AND trim(p.hcp_id) <> '' AND ids.hcp_id IS NULL) AS orphan_hcp,
             (p.quantity IS NULL OR p.quantity NOT BETWEEN 1 AND 60) AS bad_quantity,
             (p.product IS NOT NULL AND pm.canon IS NULL) AS unknown_product
      FROM prescriptions p LEFT JOIN ids ON ids.hcp_id = trim(p.hcp_id)
      LEFT JOIN product_map pm ON pm.raw = lower(trim(p.product))),
u AS (SELECT 'null_hcp' AS rule, null_hcp AS failed FROM f UNION ALL SELECT 'orphan_hcp', orphan_hcp FROM f
      UNION ALL SELECT 'bad_quantity', bad_quantity FROM f UNION ALL SELECT 'unknown_product', unknown_product FROM f)
SELECT rule, count(*) AS checked, count(*) FILTER (WHERE failed) AS failed,
       (count(*) FILTER (WHERE failed)) / count(*) AS fail_rate
FROM u GROUP BY rule
