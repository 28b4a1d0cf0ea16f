WITH ${forum_events},
members AS (SELECT usuario_id, min(day) AS cohort_day FROM forum_events WHERE usuario_id IS NOT NULL GROUP BY ALL),
cohorts AS (SELECT cohort_day, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_day, (day - cohort_day)::INTEGER AS days_since, cohort_size, count(DISTINCT usuario_id) AS n_active,
       n_active / cohort_size AS retention
FROM forum_events JOIN members USING (usuario_id) JOIN cohorts USING (cohort_day)
GROUP BY cohort_day, days_since, cohort_size
