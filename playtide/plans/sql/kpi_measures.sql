count(*) AS total_juegos,
(sign(sum(price)) * ((2 * abs(sum(price) * 100)::HUGEINT + count(price)) // (2 * nullif(count(price), 0)))::BIGINT
    * 0.01)::DECIMAL(10, 2) AS precio_promedio,
(sign(sum(pct_pos_total))
    * ((200 * abs(sum(pct_pos_total)) + count(pct_pos_total)) // (2 * nullif(count(pct_pos_total), 0)))::BIGINT
    * 0.01)::DECIMAL(12, 2) AS pct_pos_promedio,
(sign(sum(average_playtime_forever)) * ((2 * abs(sum(average_playtime_forever)) + count(average_playtime_forever))
    // (2 * nullif(count(average_playtime_forever), 0))))::INTEGER AS avg_playtime_promedio
