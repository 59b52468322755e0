-- cohort
SELECT * FROM (
SELECT e.encounter_num,
       (SELECT f.tval_char AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd = '$REGISTRY:IKNR'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "iknr",
       (SELECT f.nval_num AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd = 'LOINC:80904-6' AND f.modifier_cd = '@'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "geburtsjahr",
       (SELECT substr(f.concept_cd, 9) AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd LIKE 'P21:SEX%'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "geschlecht",
       (SELECT f.tval_char AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd = '$REGISTRY:ZIPCODE'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "zipcode",
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd LIKE 'P21:ADMR%'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "aufnahmedatum",
       (SELECT substr(f.concept_cd, 10) AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd LIKE 'P21:ADMR%'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "aufnahmegrund",
       (SELECT substr(f.concept_cd, 10) AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd LIKE 'P21:ADMC%'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "aufnahmeanlass",
       (SELECT substr(f.concept_cd, 11) AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd LIKE 'P21:MERGE%' AND f.concept_cd NOT LIKE 'P21:MERGE:J%'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "fallzusammenführung_grund",
       (SELECT CASE WHEN substr(f.concept_cd, 11) = 'J' THEN 'Y' ELSE 'NA' END AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd LIKE 'P21:MERGE:J%'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "fallzusammenführung",
       (SELECT f.nval_num AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd LIKE 'P21:DCC%'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "verweildauer_intensiv",
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd LIKE 'P21:DISR%'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "entlassung_ts",
       (SELECT substr(f.concept_cd, 10) AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd LIKE 'P21:DISR%'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "entlassungsgrund",
       (SELECT f.nval_num AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd LIKE 'P21:DV%'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "beatmungsstunden",
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd LIKE 'P21:PREADM%'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "behandlungsbeginn_vorstationär_ts",
       (SELECT f.nval_num AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd LIKE 'P21:PREADM%'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "behandlungstage_vorstationär",
       (SELECT f.start_date AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd LIKE 'P21:POSTDIS%'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "behandlungsende_nachstationär_ts",
       (SELECT f.nval_num AS v FROM observation_fact f
         WHERE f.encounter_num = e.encounter_num AND f.provider_id = 'P21' AND f.concept_cd LIKE 'P21:POSTDIS%'
         ORDER BY f.start_date DESC NULLS LAST, f.concept_cd DESC, v DESC NULLS LAST LIMIT 1) AS "behandlungstage_nachstationär"
FROM (SELECT DISTINCT encounter_num FROM study_cohort) e
) cases
WHERE aufnahmedatum IS NOT NULL
