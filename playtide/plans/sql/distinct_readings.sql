${readings},
distinct_readings AS (
    SELECT DISTINCT *, lower(estado_servidor) AS state, if(uso_cpu_pct BETWEEN 0 AND 100, uso_cpu_pct, NULL) AS cpu
    FROM readings
)
