WITH ${readings}
SELECT *, 'sensores-servidores-' || strftime(day, '%Y.%m.%d') AS indice FROM readings
