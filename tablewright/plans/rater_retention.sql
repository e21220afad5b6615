-- rater_retention: the job's result in plain SQL for DuckDB, over the input tables as views.
WITH active AS (SELECT DISTINCT user_id, date_trunc('month', rated_at)::DATE AS month FROM ratings),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, month)::INTEGER AS months_since, count(*) AS n_users,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
