WITH lagged AS (
    SELECT provider_id, CAST(date_trunc('month', import_date) AS DATE) AS import_month,
           CAST(floor((epoch_us(import_date) - epoch_us(start_date)) / 86400000000.0) AS BIGINT) AS lag_days
    FROM observation_fact
    WHERE start_date IS NOT NULL AND import_date IS NOT NULL
)
SELECT provider_id, import_month, count(*) AS n_facts,
       count(*) FILTER (WHERE lag_days > 7) AS n_late_7,
       count(*) FILTER (WHERE lag_days > 30) AS n_late_30,
       max(lag_days) AS max_lag_days
FROM lagged
GROUP BY provider_id, import_month
