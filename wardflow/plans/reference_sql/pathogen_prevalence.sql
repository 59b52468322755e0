-- cohort
, i AS ({encounter_infection_control}),
long AS (
    UNPIVOT (SELECT isolation_status, isolation_grund, keime, keime_mrsa, keime_3mrgn, keime_4mrgn,
                    keime_vre, keime_andere FROM i)
    ON COLUMNS(*) INTO NAME item VALUE value
)
SELECT item, value, count(*) AS n_cases, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM i) AS share
FROM long GROUP BY item, value
