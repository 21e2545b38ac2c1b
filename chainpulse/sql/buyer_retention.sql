, active AS (SELECT DISTINCT buyer, date_trunc('month', tx_dt) AS month FROM buyer_pairs WHERE buyer IS NOT NULL),
cohorts AS (SELECT buyer, min(month) AS cohort_month FROM active GROUP BY buyer),
sizes AS (SELECT cohort_month, count(*) AS cohort_buyers FROM cohorts GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_later,
  any_value(cohort_buyers) AS cohort_buyers, count(*) AS active_buyers, count(*) / any_value(cohort_buyers) AS retention
FROM active JOIN cohorts USING (buyer) JOIN sizes USING (cohort_month) GROUP BY ALL
