-- cohort
, d AS ({encounter_diagnostics}),
long AS (
    SELECT test, status FROM d
    UNPIVOT INCLUDE NULLS (status FOR test IN (labor, bga, urinschnelltest, ekg, sonographie, echo, cct, ct, traumascan,
                    roengten_wirbelsaeule, roentgen_thorax, roentgen_becken, roentgen_extremitaet,
                    roentgen_sonstiges, mrt))
)
SELECT test,
       count(*) FILTER (WHERE status LIKE '% durchgefuehrt' AND status NOT LIKE '% nicht durchgefuehrt') AS n_done,
       count(*) FILTER (WHERE status LIKE '% nicht durchgefuehrt') AS n_not_done,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT LIKE '% durchgefuehrt') AS n_other,
       count(*) FILTER (WHERE status IS NULL) AS n_missing
FROM long GROUP BY test
