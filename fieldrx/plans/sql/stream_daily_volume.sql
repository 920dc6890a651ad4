-- Daily clean units split by whether the row loaded within 7 days after its day ended (UTC).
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
rx AS (SELECT DISTINCT prescription_id, hcp_id, product, prescription_date, quantity, copay_amount, loaded_at FROM prescriptions),
ids AS (SELECT DISTINCT hcp_id FROM prescribers WHERE hcp_id IS NOT NULL),
clean AS (SELECT rx.* FROM rx JOIN ids ON ids.hcp_id = trim(rx.hcp_id) WHERE trim(rx.hcp_id) <> '' AND rx.quantity BETWEEN 1 AND 60),
l AS (SELECT prescription_date, quantity,
             loaded_at > CAST(prescription_date + INTERVAL 8 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS late FROM clean)
SELECT prescription_date, count(*) FILTER (WHERE NOT late) AS on_time_rx,
       coalesce(sum(quantity) FILTER (WHERE NOT late), 0)::BIGINT AS on_time_units,
       count(*) FILTER (WHERE late) AS late_rx, coalesce(sum(quantity) FILTER (WHERE late), 0)::BIGINT AS late_units
FROM l GROUP BY 1
