-- Monthly clean volume from the first to the last month, empty months as zeros.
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
per AS (SELECT date_trunc('month', prescription_date)::DATE AS period_start, count(*) AS rx_count,
               sum(quantity)::BIGINT AS units, sum(copay_amount) AS copay_total FROM clean GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 1 MONTH))::DATE AS period_start FROM per),
full_ AS (SELECT c.period_start, coalesce(p.rx_count, 0) AS rx_count, coalesce(p.units, 0) AS units,
                 coalesce(p.copay_total, 0)::DECIMAL(20,2) AS copay_total FROM cal c LEFT JOIN per p USING (period_start))
SELECT period_start, rx_count, units, copay_total,
       units - lag(units) OVER (ORDER BY period_start) AS units_change,
       CASE WHEN lag(units) OVER (ORDER BY period_start) <> 0
            THEN 100.0 * (units - lag(units) OVER (ORDER BY period_start)) / lag(units) OVER (ORDER BY period_start) END AS units_pct_change
FROM full_
