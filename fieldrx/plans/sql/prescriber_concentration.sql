-- Concentration of clean units across prescribers: top shares and Gini.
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
x AS (SELECT hcp_id, sum(quantity)::BIGINT AS x FROM clean GROUP BY 1),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS i, row_number() OVER (ORDER BY x DESC) AS d, count(*) OVER () AS n,
             sum(x) OVER () AS total FROM x)
SELECT any_value(n) AS n_prescribers, any_value(total)::BIGINT AS total_units,
       CASE WHEN any_value(total) <> 0 THEN max(x) / any_value(total) END AS top1_share,
       CASE WHEN any_value(total) <> 0 THEN sum(x) FILTER (WHERE d <= ceil(n * 0.01)) / any_value(total) END AS top_1pct_share,
       CASE WHEN any_value(total) <> 0 THEN sum(x) FILTER (WHERE d <= ceil(n * 0.10)) / any_value(total) END AS top_10pct_share,
       CASE WHEN any_value(total) <> 0 THEN sum((2 * i - n - 1) * x) / (any_value(n) * any_value(total)) END AS gini
FROM r
