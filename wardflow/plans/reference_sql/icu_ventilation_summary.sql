-- cohort
, b AS ({billing_cases})
SELECT CAST(date_trunc('month', aufnahmedatum) AS DATE) AS month, count(*) AS n_cases,
       count(verweildauer_intensiv) AS n_icu,
       count(*) FILTER (WHERE beatmungsstunden > 0) AS n_ventilated,
       coalesce(sum(beatmungsstunden), 0) AS total_ventilation_hours,
       max(verweildauer_intensiv) AS max_icu
FROM b GROUP BY 1
