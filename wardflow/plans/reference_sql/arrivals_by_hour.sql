SELECT CAST(isodow(start_date) AS INTEGER) AS weekday, CAST(hour(start_date) AS INTEGER) AS hour,
       count(*) AS n_visits, count(*) - count(end_date) AS n_open,
       avg((epoch_us(end_date) - epoch_us(start_date)) / 3600000000.0) AS mean_stay_hours
FROM visit_dimension
WHERE start_date IS NOT NULL
GROUP BY 1, 2
