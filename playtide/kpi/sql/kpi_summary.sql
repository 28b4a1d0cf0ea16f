WITH ${daily_kpis}
SELECT * FROM daily_kpis
