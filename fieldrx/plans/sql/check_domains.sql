-- Unknown labels and known labels in non-canonical spelling.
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
    ('basalin','Basalin'),('rapidose','Rapidose'),('degluron','Degluron'),('somavita','Somavita'))
SELECT 'prescribers' AS table_name, 'domains' AS rule, 'country' AS column_name, count(x.country) AS checked, count(*) FILTER (WHERE x.country IS NOT NULL AND m.canon IS NULL) AS failed FROM prescribers x LEFT JOIN country_map m ON m.raw = lower(trim(x.country))
UNION ALL SELECT 'prescribers', 'variants', 'country', count(x.country), count(*) FILTER (WHERE m.canon IS NOT NULL AND m.canon <> x.country) FROM prescribers x LEFT JOIN country_map m ON m.raw = lower(trim(x.country))
UNION ALL SELECT 'prescribers' AS table_name, 'domains' AS rule, 'hcp_tier' AS column_name, count(x.hcp_tier) AS checked, count(*) FILTER (WHERE x.hcp_tier IS NOT NULL AND m.canon IS NULL) AS failed FROM prescribers x LEFT JOIN tier_map m ON m.raw = lower(trim(x.hcp_tier))
UNION ALL SELECT 'prescribers', 'variants', 'hcp_tier', count(x.hcp_tier), count(*) FILTER (WHERE m.canon IS NOT NULL AND m.canon <> x.hcp_tier) FROM prescribers x LEFT JOIN tier_map m ON m.raw = lower(trim(x.hcp_tier))
UNION ALL SELECT 'targeting' AS table_name, 'domains' AS rule, 'hcp_tier' AS column_name, count(x.hcp_tier) AS checked, count(*) FILTER (WHERE x.hcp_tier IS NOT NULL AND m.canon IS NULL) AS failed FROM targeting x LEFT JOIN tier_map m ON m.raw = lower(trim(x.hcp_tier))
UNION ALL SELECT 'targeting', 'variants', 'hcp_tier', count(x.hcp_tier), count(*) FILTER (WHERE m.canon IS NOT NULL AND m.canon <> x.hcp_tier) FROM targeting x LEFT JOIN tier_map m ON m.raw = lower(trim(x.hcp_tier))
UNION ALL SELECT 'targeting' AS table_name, 'domains' AS rule, 'priority' AS column_name, count(x.priority) AS checked, count(*) FILTER (WHERE x.priority IS NOT NULL AND m.canon IS NULL) AS failed FROM targeting x LEFT JOIN priority_map m ON m.raw = lower(trim(x.priority))
UNION ALL SELECT 'targeting', 'variants', 'priority', count(x.priority), count(*) FILTER (WHERE m.canon IS NOT NULL AND m.canon <> x.priority) FROM targeting x LEFT JOIN priority_map m ON m.raw = lower(trim(x.priority))
UNION ALL SELECT 'prescriptions' AS table_name, 'domains' AS rule, 'product' AS column_name, count(x.product) AS checked, count(*) FILTER (WHERE x.product IS NOT NULL AND m.canon IS NULL) AS failed FROM prescriptions x LEFT JOIN product_map m ON m.raw = lower(trim(x.product))
UNION ALL SELECT 'prescriptions', 'variants', 'product', count(x.product), count(*) FILTER (WHERE m.canon IS NOT NULL AND m.canon <> x.product) FROM prescriptions x LEFT JOIN product_map m ON m.raw = lower(trim(x.product))
UNION ALL SELECT 'territories' AS table_name, 'domains' AS rule, 'region' AS column_name, count(x.region) AS checked, count(*) FILTER (WHERE x.region IS NOT NULL AND m.canon IS NULL) AS failed FROM territories x LEFT JOIN region_map m ON m.raw = lower(trim(x.region))
UNION ALL SELECT 'territories', 'variants', 'region', count(x.region), count(*) FILTER (WHERE m.canon IS NOT NULL AND m.canon <> x.region) FROM territories x LEFT JOIN region_map m ON m.raw = lower(trim(x.region))
UNION ALL SELECT 'field_notes' AS table_name, 'domains' AS rule, 'region' AS column_name, count(x.region) AS checked, count(*) FILTER (WHERE x.region IS NOT NULL AND m.canon IS NULL) AS failed FROM field_notes x LEFT JOIN region_map m ON m.raw = lower(trim(x.region))
UNION ALL SELECT 'field_notes', 'variants', 'region', count(x.region), count(*) FILTER (WHERE m.canon IS NOT NULL AND m.canon <> x.region) FROM field_notes x LEFT JOIN region_map m ON m.raw = lower(trim(x.region))
) c
