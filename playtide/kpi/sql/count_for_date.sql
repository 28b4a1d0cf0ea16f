WITH ${daily_kpis}
SELECT count(*) AS filas_hoy FROM daily_kpis
