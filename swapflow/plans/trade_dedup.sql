SELECT * EXCLUDE (ingested_at),
       count(*) AS copies,
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM trades
GROUP BY ALL
