-- Silver and gold tables derived from the raw extracts, written as DuckDB
-- common table expressions. Queries that check a report append their final
-- SELECT to "WITH " followed by this text. It restates the cleaning and
-- modelling rules independently of the Spark code: survivors are picked with
-- ROW_NUMBER, and the date key is found by comparing text as the rule says.
silver_patient_records AS (
  SELECT DISTINCT
    coalesce(Patient_id, 'NA') AS patient_id, coalesce(Patient_name, 'NA') AS patient_name,
    coalesce(patient_gender, 'NA') AS patient_gender, coalesce(patient_birth_date, 'NA') AS patient_birth_date,
    coalesce(patient_phone, 'NA') AS patient_phone, coalesce(disease_name, 'NA') AS disease_name,
    coalesce(city, 'NA') AS city, coalesce(hospital_id, 'NA') AS hospital_id
  FROM patient_records
),
silver_subscriber AS (
  SELECT DISTINCT
    coalesce(sub_id, 'NA') AS sub_id, coalesce(first_name, 'NA') AS first_name, coalesce(last_name, 'NA') AS last_name,
    coalesce(Birth_Date, 'NA') AS birth_date, coalesce(Gender, 'NA') AS gender, coalesce(Phone, 'NA') AS phone,
    coalesce(Street, 'NA') AS street, coalesce(City, 'NA') AS city, coalesce(Country, 'NA') AS country,
    coalesce(Zip_Code, 'NA') AS zip_code, coalesce(Subgrp_id, 'NA') AS subgrp_id, coalesce(Elig_ind, 'NA') AS elig_ind,
    coalesce(eff_date, 'NA') AS eff_date, coalesce(term_date, 'NA') AS term_date
  FROM subscriber
),
claims_filled AS (
  SELECT DISTINCT
    claim_id,
    CASE WHEN trim(patient_id) = 'NaN' THEN 'NA' ELSE coalesce(patient_id, 'NA') END AS patient_id,
    CASE WHEN trim(SUB_ID) = 'NaN' THEN 'NA' ELSE coalesce(SUB_ID, 'NA') END AS sub_id,
    CASE WHEN trim(disease_name) = 'NaN' THEN 'NA' ELSE coalesce(disease_name, 'NA') END AS disease_name,
    CASE WHEN trim(claim_type) = 'NaN' THEN 'NA' ELSE coalesce(claim_type, 'NA') END AS claim_type,
    CASE WHEN trim(claim_amount) = 'NaN' THEN 'NA' ELSE coalesce(claim_amount, 'NA') END AS claim_amount,
    CASE WHEN trim(Claim_Or_Rejected) = 'NaN' THEN 'NA' ELSE coalesce(Claim_Or_Rejected, 'NA') END AS Claim_Or_Rejected,
    CASE WHEN trim(claim_date) = 'NaN' THEN 'NA' ELSE coalesce(claim_date, 'NA') END AS claim_date,
    received_at
  FROM claims
),
silver_claims AS (
  SELECT claim_id, patient_id, sub_id, disease_name, claim_type,
    CASE WHEN regexp_full_match(trim(claim_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trim(claim_amount) AS DOUBLE) END AS claim_amount,
    Claim_Or_Rejected, claim_date, received_at
  FROM claims_filled
),
silver_hospital AS (
  SELECT DISTINCT coalesce(Hospital_id, 'NA') AS hospital_id, coalesce(Hospital_name, 'NA') AS hospital_name,
    coalesce(city, 'NA') AS city, coalesce(state, 'NA') AS state, coalesce(country, 'NA') AS country
  FROM hospital
),
silver_disease AS (
  SELECT DISTINCT coalesce(Disease_ID, 'NA') AS disease_id, coalesce(Disease_name, 'NA') AS disease_name,
    coalesce(SubGrpID, 'NA') AS subgrpid
  FROM disease
),
silver_policy_group AS (
  SELECT DISTINCT coalesce(Grp_Id, 'NA') AS grp_id, coalesce(Grp_Name, 'NA') AS grp_name,
    coalesce(Grp_Type, 'NA') AS grp_type, coalesce(Country, 'NA') AS country, coalesce(city, 'NA') AS city,
    coalesce(premium_written, 'NA') AS premium_written, coalesce(year, 'NA') AS year
  FROM policy_group
),
silver_subgroup AS (
  SELECT DISTINCT coalesce(SubGrp_id, 'NA') AS subgrp_id, coalesce(SubGrp_Name, 'NA') AS subgrp_name,
    coalesce(Monthly_Premium, 'NA') AS monthly_premium
  FROM subgroup
),
silver_grpsubgrp AS (
  SELECT DISTINCT coalesce(SubGrp_ID, 'NA') AS subgrp_id, coalesce(Grp_Id, 'NA') AS grp_id
  FROM grpsubgrp
),
dim_hospital AS (
  SELECT hospital_id, hospital_name, city, state, country FROM (
    SELECT *, row_number() OVER (PARTITION BY hospital_id ORDER BY hospital_name ASC NULLS LAST,
      city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST) AS rn
    FROM silver_hospital) WHERE rn = 1
),
disease_typed AS (
  SELECT
    CASE WHEN regexp_full_match(trim(disease_id), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(trim(disease_id) AS DECIMAL(38,18))) AS INTEGER) END AS disease_id,
    disease_name, subgrpid AS subgrp_id
  FROM silver_disease
),
dim_disease AS (
  SELECT disease_id, disease_name, subgrp_id FROM (
    SELECT *, row_number() OVER (PARTITION BY disease_id ORDER BY disease_name ASC NULLS LAST,
      subgrp_id ASC NULLS LAST) AS rn
    FROM disease_typed) WHERE rn = 1
),
subgroup_pairs AS (
  SELECT s.subgrp_id, s.subgrp_name,
    CASE WHEN regexp_full_match(trim(s.monthly_premium), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trim(s.monthly_premium) AS DECIMAL(10,2)) END AS monthly_premium,
    m.grp_id
  FROM silver_subgroup s LEFT JOIN silver_grpsubgrp m ON s.subgrp_id = m.subgrp_id
),
dim_subgroup AS (
  SELECT subgrp_id, subgrp_name, monthly_premium, grp_id FROM (
    SELECT *, row_number() OVER (PARTITION BY subgrp_id ORDER BY subgrp_name ASC NULLS LAST,
      monthly_premium ASC NULLS LAST, grp_id ASC NULLS LAST) AS rn
    FROM subgroup_pairs) WHERE rn = 1
),
group_typed AS (
  SELECT grp_id, grp_name, grp_type, country, city,
    CASE WHEN regexp_full_match(trim(premium_written), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trim(premium_written) AS DECIMAL(14,2)) END AS premium_written,
    CASE WHEN regexp_full_match(trim(year), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(trim(year) AS DECIMAL(38,18))) AS INTEGER) END AS year
  FROM silver_policy_group
),
dim_group AS (
  SELECT grp_id, grp_name, grp_type, country, city, premium_written, year FROM (
    SELECT *, row_number() OVER (PARTITION BY grp_id ORDER BY grp_name ASC NULLS LAST, grp_type ASC NULLS LAST,
      country ASC NULLS LAST, city ASC NULLS LAST, premium_written ASC NULLS LAST, year ASC NULLS LAST) AS rn
    FROM group_typed) WHERE rn = 1
),
subscriber_typed AS (
  SELECT sub_id, first_name, last_name,
    CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(trim(birth_date), '%Y-%m-%d') AS DATE) END AS birth_date,
    gender, phone, street, city, country, zip_code, subgrp_id, elig_ind,
    CASE WHEN regexp_full_match(trim(eff_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(trim(eff_date), '%Y-%m-%d') AS DATE) END AS eff_date,
    CASE WHEN regexp_full_match(trim(term_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(trim(term_date), '%Y-%m-%d') AS DATE) END AS term_date
  FROM silver_subscriber
),
dim_subscriber AS (
  SELECT sub_id, first_name, last_name, birth_date, gender, phone, street, city, country, zip_code, subgrp_id,
    elig_ind, eff_date, term_date FROM (
    SELECT *, row_number() OVER (PARTITION BY sub_id ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST,
      birth_date ASC NULLS LAST, gender ASC NULLS LAST, phone ASC NULLS LAST, street ASC NULLS LAST,
      city ASC NULLS LAST, country ASC NULLS LAST, zip_code ASC NULLS LAST, subgrp_id ASC NULLS LAST,
      elig_ind ASC NULLS LAST, eff_date ASC NULLS LAST, term_date ASC NULLS LAST) AS rn
    FROM subscriber_typed) WHERE rn = 1
),
patient_pairs AS (
  SELECT p.patient_id, p.patient_name, p.patient_gender,
    CASE WHEN regexp_full_match(trim(p.patient_birth_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(trim(p.patient_birth_date), '%Y-%m-%d') AS DATE) END AS patient_birth_date,
    p.patient_phone, p.disease_name, p.city, p.hospital_id, h.hospital_name
  FROM silver_patient_records p LEFT JOIN silver_hospital h ON p.hospital_id = h.hospital_id
),
dim_patient AS (
  SELECT patient_id, patient_name, patient_gender, patient_birth_date, patient_phone, disease_name, city,
    hospital_id, hospital_name FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY patient_name ASC NULLS LAST,
      patient_gender ASC NULLS LAST, patient_birth_date ASC NULLS LAST, patient_phone ASC NULLS LAST,
      disease_name ASC NULLS LAST, city ASC NULLS LAST, hospital_id ASC NULLS LAST, hospital_name ASC NULLS LAST) AS rn
    FROM patient_pairs) WHERE rn = 1
),
strict_dates AS (
  SELECT DISTINCT
    CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(claim_date, '%Y-%m-%d') AS DATE) END AS full_date
  FROM silver_claims
),
dim_date AS (
  SELECT
    CASE WHEN full_date IS NULL THEN -1
         ELSE CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) END AS date_id,
    full_date, CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
    strftime(full_date, '%B') AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter,
    CAST(year(full_date) AS INTEGER) AS year
  FROM strict_dates
),
claims_repaired AS (
  SELECT *, CASE WHEN length(sub_id) = 9 THEN 'SUBID1000' || substr(sub_id, 6, 4) ELSE sub_id END AS fixed_sub_id
  FROM silver_claims
),
fact_claims AS (
  SELECT
    TRY_CAST(c.claim_id AS INTEGER) AS claim_id, c.patient_id, c.fixed_sub_id AS sub_id, c.disease_name,
    p.hospital_id, s.subgrp_id, g.grp_id, d.date_id, c.claim_type,
    TRY_CAST(c.claim_amount AS DECIMAL(12,2)) AS claim_amount, c.Claim_Or_Rejected AS claim_or_rejected,
    CASE WHEN regexp_full_match(trim(c.claim_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(trim(c.claim_date), '%Y-%m-%d') AS DATE) END AS claim_date
  FROM claims_repaired c
  LEFT JOIN dim_date d ON c.claim_date = strftime(d.full_date, '%Y-%m-%d')
  LEFT JOIN dim_patient p ON c.patient_id = p.patient_id
  LEFT JOIN dim_subscriber s ON c.fixed_sub_id = s.sub_id
  LEFT JOIN dim_subgroup g ON s.subgrp_id = g.subgrp_id
)
