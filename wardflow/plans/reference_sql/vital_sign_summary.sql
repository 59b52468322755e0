-- cohort
, v AS ({encounter_vitals}),
long AS (
    SELECT vital, value FROM v
    UNPIVOT INCLUDE NULLS (value FOR vital IN (atemfrequenz, saettigung, blutdruck_sys, herzfrequenz, kerntemperatur, schmerzskala))
)
SELECT vital, count(value) AS n_values, count(*) - count(value) AS n_missing,
       min(value) AS min_value, max(value) AS max_value, avg(CAST(value AS DOUBLE)) AS mean_value
FROM long GROUP BY vital
