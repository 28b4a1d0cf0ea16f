WITH ${daily_kpis}
SELECT 'batch' AS check_name, 'kpi_resumen_juegos' AS dataset, count(*) > 0 AS ok,
       if(ok, 'ran', 'missing') AS status, count(*) AS filas_hoy
FROM daily_kpis
