WITH names AS (SELECT ['dim_juego', 'dim_genero', 'dim_fecha', 'dim_desarrollador', 'dim_publisher'] AS names),
used AS (
    SELECT unnest(names) AS dimension,
           unnest([juego_key, genero_key, fecha_key, desarrollador_key, publisher_key]) AS key
    FROM fact_juego_metricas, names
),
listed AS (
    SELECT 'dim_juego' AS dimension, juego_key AS key FROM dim_juego
    UNION ALL SELECT 'dim_genero', genero_key FROM dim_genero
    UNION ALL SELECT 'dim_fecha', fecha_key FROM dim_fecha
    UNION ALL SELECT 'dim_desarrollador', desarrollador_key FROM dim_desarrollador
    UNION ALL SELECT 'dim_publisher', publisher_key FROM dim_publisher
),
orphans AS (SELECT * FROM used ANTI JOIN listed USING (dimension, key) WHERE key IS NOT NULL),
unused AS (SELECT * FROM listed ANTI JOIN used USING (dimension, key))
SELECT dimension, (SELECT count(*) FROM fact_juego_metricas) AS n_facts,
       (SELECT count(*) FROM used WHERE dimension = d.dimension AND key IS NULL) AS n_null,
       (SELECT count(*) FROM orphans WHERE dimension = d.dimension) AS n_orphan,
       (SELECT count(*) FROM used JOIN listed USING (dimension, key) WHERE dimension = d.dimension) AS n_matched,
       (SELECT count(DISTINCT key) FROM orphans WHERE dimension = d.dimension) AS n_orphan_keys,
       (SELECT count(*) FROM unused WHERE dimension = d.dimension) AS n_unused,
       (SELECT count(*) > 0 AND count(*) = count(listed.key)
        FROM used LEFT JOIN listed USING (dimension, key) WHERE dimension = d.dimension) AS ok
FROM (SELECT unnest(names) AS dimension FROM names) d
