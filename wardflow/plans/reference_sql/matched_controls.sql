-- cohort
, candidates AS (
    SELECT b.* FROM cohort_base b
    WHERE NOT EXISTS (SELECT 1 FROM consent_hits h WHERE h.encounter_num = b.encounter_num)
      AND (b.age_in_years IS NULL OR b.age_in_years >= 18)
      AND b.patient_num NOT IN (SELECT patient_num FROM study_cohort)
),
ranked AS (
    SELECT s.encounter_num, s.patient_num,
           row_number() OVER (
               PARTITION BY s.encounter_num, s.patient_num
               ORDER BY abs(epoch_us(s.admission_date) - epoch_us(c.admission_date)), c.encounter_num, c.patient_num
           ) AS position,
           c.encounter_num AS control_encounter_num, c.patient_num AS control_patient_num,
           c.admission_date AS control_admission
    FROM study_cohort s JOIN candidates c ON c.gender = s.gender AND c.age_in_years = s.age_in_years
)
SELECT * FROM ranked WHERE position <= 3
