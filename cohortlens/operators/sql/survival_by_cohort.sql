-- uses: survival_input
SELECT * FROM (
WITH months AS (
  SELECT cohort_month, customers, CAST(unnest(range(0, 25)) AS INTEGER) AS t
  FROM (SELECT cohort_month, count(*) AS customers FROM survival_input GROUP BY cohort_month) c
),
losses AS (
  SELECT e.cohort_month, e.duration, e.lost,
         (SELECT count(*) FROM survival_input a WHERE a.cohort_month = e.cohort_month AND a.observed_duration_t >= e.duration) AS staying
  FROM (SELECT cohort_month, observed_duration_t AS duration, sum(event_churned_e) AS lost
        FROM survival_input GROUP BY cohort_month, observed_duration_t) e
),
read AS (
  SELECT m.cohort_month, m.t, m.customers,
         (SELECT count(*) FROM survival_input a WHERE a.cohort_month = m.cohort_month AND a.observed_duration_t >= m.t) AS at_risk,
         coalesce(product(1 - l.lost / CAST(l.staying AS DOUBLE)), 1.0) AS s,
         coalesce(sum(CASE WHEN l.staying > l.lost THEN l.lost / (CAST(l.staying AS DOUBLE) * (l.staying - l.lost)) END), 0.0) AS g
  FROM months m LEFT JOIN losses l ON l.cohort_month = m.cohort_month AND l.duration <= m.t
  GROUP BY m.cohort_month, m.t, m.customers
),
bounds AS (
  SELECT *, cohort_month + to_months(t) <= DATE '2025-10-01' AS seen,
         CASE WHEN s > 0 AND s < 1 THEN 1.959964 * sqrt(g) / abs(ln(s)) END AS c
  FROM read
)
SELECT cohort_month, t AS tenure_month_t, customers, at_risk,
       CASE WHEN seen THEN s END AS survival_probability_s_t,
       CASE WHEN seen THEN coalesce(pow(s, exp(c)), s) END AS ci_lower_bound,
       CASE WHEN seen THEN coalesce(pow(s, exp(-c)), s) END AS ci_upper_bound
FROM bounds
) t
