-- uses: record_landings
SELECT source_table, block_time::DATE AS block_date_utc, count(*) AS records,
       sum(copies - 1)::BIGINT AS extra_copies, count(*) FILTER (missed) AS missed,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_delay,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM record_landings
GROUP BY 1, 2
