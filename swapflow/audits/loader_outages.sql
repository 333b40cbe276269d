-- uses: record_landings
SELECT source_table, min(slice_start) AS outage_start,
       max(slice_start) + INTERVAL 5 MINUTE AS outage_end, sum(n)::BIGINT AS records,
       sum(late)::BIGINT AS missed, max(complete_at) AS recovered_at
FROM (
    SELECT source_table, time_bucket(INTERVAL 5 MINUTE, block_time) AS slice_start, count(*) AS n,
           count(*) FILTER (missed) AS late, max(landed) AS complete_at,
           max(if(late / n <= 0.5, slice_start, NULL))
               OVER (PARTITION BY source_table ORDER BY slice_start) AS last_healthy
    FROM record_landings
    GROUP BY source_table, slice_start
)
WHERE late / n > 0.5
GROUP BY source_table, last_healthy
HAVING sum(late) >= 3
