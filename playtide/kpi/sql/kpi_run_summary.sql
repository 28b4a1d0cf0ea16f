WITH ${daily_kpis}
SELECT dimension, count(*) AS n_rows FROM daily_kpis GROUP BY dimension
