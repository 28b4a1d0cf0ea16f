WITH ${distinct_readings},
points AS (SELECT * FROM distinct_readings WHERE cpu IS NOT NULL AND latencia_ms BETWEEN 0 AND 999),
fitted AS (
    SELECT servidor_id, regr_slope(latencia_ms, cpu) AS slope, regr_intercept(latencia_ms, cpu) AS intercept
    FROM points GROUP BY servidor_id HAVING count(*) >= 10 AND min(cpu) < max(cpu)
)
SELECT servidor_id, count(*) AS n_readings, slope, intercept,
       sqrt(avg(pow(latencia_ms - intercept - slope * cpu, 2))) AS rmse, intercept + 90 * slope AS latency_at_90
FROM points LEFT JOIN fitted USING (servidor_id) GROUP BY servidor_id, slope, intercept
