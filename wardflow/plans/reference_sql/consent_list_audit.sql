WITH ids AS (
    SELECT DISTINCT 'PAT' AS level, patient_ide AS ide FROM patient_mapping WHERE patient_ide IS NOT NULL
    UNION
    SELECT DISTINCT 'ENC', encounter_ide FROM encounter_mapping WHERE encounter_ide IS NOT NULL
    UNION
    SELECT DISTINCT 'BIL', tval_char FROM observation_fact WHERE concept_cd LIKE '$REGISTRY:Fall%' AND tval_char IS NOT NULL
),
entries AS (
    SELECT study_id, optinout, pat_ref, pat_psn, create_date, count(*) AS n_copies
    FROM optinout_patients GROUP BY ALL
),
checked AS (
    SELECT e.*,
           (e.pat_ref IS NULL OR e.pat_ref NOT IN ('PAT', 'ENC', 'BIL') OR e.optinout IS NULL
            OR e.optinout NOT IN ('O', 'I') OR e.study_id IS NULL) AS bad_value,
           NOT EXISTS (SELECT 1 FROM ids WHERE ids.level = e.pat_ref AND ids.ide = e.pat_psn) AS no_match,
           EXISTS (SELECT 1 FROM ids WHERE ids.ide = e.pat_psn AND (e.pat_ref IS NULL OR ids.level <> e.pat_ref)) AS elsewhere
    FROM entries e
),
issued AS (
    SELECT *, concat_ws(',', CASE WHEN bad_value THEN 'bad_value' END, CASE WHEN no_match THEN 'no_match' END,
                        CASE WHEN no_match AND elsewhere THEN 'other_level' END) AS issues
    FROM checked
)
SELECT study_id, optinout, pat_ref, pat_psn, create_date, issues, n_copies FROM issued WHERE issues <> ''
