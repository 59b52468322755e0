WITH hours AS (SELECT unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-12-31 23:00', INTERVAL 1 HOUR)) AS hour),
present AS (SELECT hour, count(*) AS n FROM hours JOIN visit_dimension ON start_date <= hour AND end_date > hour GROUP BY hour),
arrived AS (SELECT date_trunc('hour', start_date) AS hour, count(*) AS n FROM visit_dimension GROUP BY 1),
departed AS (SELECT date_trunc('hour', end_date) AS hour, count(*) AS n FROM visit_dimension GROUP BY 1)
SELECT hour, coalesce(p.n, 0) AS n_present, coalesce(a.n, 0) AS n_arrivals, coalesce(d.n, 0) AS n_departures
FROM hours LEFT JOIN present p USING (hour) LEFT JOIN arrived a USING (hour) LEFT JOIN departed d USING (hour)
