-- Lag from event date to the UTC load date, bucketed, for prescriptions and notes.
WITH lags AS (
    SELECT 'prescriptions' AS table_name, (CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - prescription_date) AS lag FROM prescriptions
    UNION ALL
    SELECT 'field_notes', (CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - note_date) FROM field_notes)
SELECT table_name,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30'
            WHEN lag <= 90 THEN '31-90' ELSE 'over_90' END AS lag_bucket,
       count(*) AS rows, max(lag)::INTEGER AS max_lag_days
FROM lags GROUP BY 1, 2
