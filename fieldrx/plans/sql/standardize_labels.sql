-- Every raw label per attribute with its canonical value and row count.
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
v AS (SELECT 'country' AS attribute, country AS raw_value FROM prescribers
      UNION ALL SELECT 'tier', hcp_tier FROM prescribers UNION ALL SELECT 'tier', hcp_tier FROM targeting
      UNION ALL SELECT 'priority', priority FROM targeting UNION ALL SELECT 'product', product FROM prescriptions
      UNION ALL SELECT 'region', region FROM territories UNION ALL SELECT 'region', region FROM field_notes),
g AS (SELECT attribute, raw_value, count(*) AS n_rows FROM v GROUP BY ALL),
maps AS (SELECT 'country' AS attribute, raw, canon FROM country_map UNION ALL SELECT 'tier', raw, canon FROM tier_map
         UNION ALL SELECT 'priority', raw, canon FROM priority_map UNION ALL SELECT 'product', raw, canon FROM product_map
         UNION ALL SELECT 'region', raw, canon FROM region_map)
SELECT g.attribute, g.raw_value, m.canon AS canonical, m.canon IS NOT NULL AS known, g.n_rows
FROM g LEFT JOIN maps m ON m.attribute = g.attribute AND m.raw = lower(trim(g.raw_value))
