WITH RECURSIVE links AS (
    SELECT desarrollador_key, publisher_key, count(*) AS n_facts
    FROM fact_juego_metricas JOIN dim_desarrollador USING (desarrollador_key) JOIN dim_publisher USING (publisher_key)
    GROUP BY ALL
),
-- Every link takes the lowest label among the links that share a company with it, until none changes.
spread (desarrollador_key, publisher_key, n_facts, label, changing) AS (
    SELECT *, desarrollador_key, true FROM links
    UNION ALL
    SELECT desarrollador_key, publisher_key, n_facts, lowest, bool_or(lowest < label) OVER ()
    FROM (SELECT *, least(min(label) OVER (PARTITION BY desarrollador_key),
                          min(label) OVER (PARTITION BY publisher_key)) AS lowest
          FROM spread WHERE changing)
),
labelled AS (SELECT desarrollador_key, publisher_key, n_facts, min(label) AS group_key FROM spread GROUP BY ALL),
sizes AS (
    SELECT group_key, count(DISTINCT desarrollador_key) AS n_developers, count(DISTINCT publisher_key) AS n_publishers,
           sum(n_facts)::BIGINT AS n_facts
    FROM labelled GROUP BY ALL
)
SELECT *
FROM (SELECT 'desarrollador' AS kind, desarrollador_key AS company_key, group_key FROM labelled
      UNION SELECT 'publisher', publisher_key, group_key FROM labelled)
JOIN sizes USING (group_key)
