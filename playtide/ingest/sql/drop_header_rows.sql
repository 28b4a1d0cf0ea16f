WITH ${log_lines}
SELECT archivo, num_linea, linea FROM log_lines
