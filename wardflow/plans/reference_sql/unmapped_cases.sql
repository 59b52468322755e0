-- cohort
, flags AS (
    SELECT b.encounter_num,
           bool_or(i.level = 'PAT') AS has_pat, bool_or(i.level = 'ENC') AS has_enc,
           bool_or(i.level = 'BIL') AS has_bil
    FROM (SELECT DISTINCT encounter_num FROM cohort_base) b
    LEFT JOIN case_ids i ON i.encounter_num = b.encounter_num
    GROUP BY b.encounter_num
)
SELECT encounter_num,
       CASE WHEN NOT coalesce(has_enc, false) AND NOT coalesce(has_pat, false) THEN 'ENC,PAT'
            WHEN NOT coalesce(has_enc, false) THEN 'ENC' ELSE 'PAT' END AS missing,
       coalesce(has_bil, false) AS has_billing_id
FROM flags
WHERE NOT coalesce(has_pat, false) OR NOT coalesce(has_enc, false)
