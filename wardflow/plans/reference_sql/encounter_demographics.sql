-- cohort
SELECT d.*, substring(d.plz, 1, 3) AS plz_kurz FROM (
SELECT c.encounter_num, c.patient_num,
       c.gender AS geschlecht, c.admission_date AS aufnahme_ts, c.discharge_date AS entlassung_ts,
       CASE
           WHEN c.age_in_years BETWEEN 0 AND 5 THEN '0-6'
           WHEN c.age_in_years BETWEEN 7 AND 10 THEN '7-10'
           WHEN c.age_in_years BETWEEN 11 AND 13 THEN '11-13'
           WHEN c.age_in_years BETWEEN 14 AND 17 THEN '14-17'
           WHEN c.age_in_years BETWEEN 18 AND 24 THEN '18-24'
           WHEN c.age_in_years BETWEEN 25 AND 99
               THEN CAST(c.age_in_years - (c.age_in_years - 25) % 5 AS VARCHAR) || '-'
                    || CAST(c.age_in_years - (c.age_in_years - 25) % 5 + 4 AS VARCHAR)
           WHEN c.age_in_years >= 100 THEN '100+'
           ELSE CAST(c.age_in_years AS VARCHAR)
       END AS altersgruppe,
       (SELECT f.tval_char FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = '$REGISTRY:KKNAME' AND f.provider_id = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, f.tval_char DESC NULLS LAST LIMIT 1) AS kkname,
       (SELECT f.tval_char FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = '$REGISTRY:IKNR' AND f.provider_id = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, f.tval_char DESC NULLS LAST LIMIT 1) AS iknr,
       (SELECT f.tval_char FROM observation_fact f
         WHERE f.encounter_num = c.encounter_num AND f.concept_cd = '$REGISTRY:ZIPCODE' AND f.provider_id = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, f.tval_char DESC NULLS LAST LIMIT 1) AS plz
FROM study_cohort c
) d
