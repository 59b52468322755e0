-- cohort
, s AS ({department_stays})
SELECT fab_fachabteilung, count(*) AS n_stays,
       count(*) FILTER (WHERE intensivbett = 'Y') AS n_icu,
       count(*) FILTER (WHERE fab_entlassungsdatum IS NULL) AS n_open,
       avg((epoch_us(fab_entlassungsdatum) - epoch_us(fab_aufnahmedatum)) / 3600000000.0) AS mean_hours
FROM s GROUP BY fab_fachabteilung
