-- uses: trade_dedup
SELECT slice_start, slice_start + INTERVAL 5 MINUTE AS slice_end,
       slice_start + INTERVAL 10 MINUTE AS run_at,
       coalesce(t.raw, 0)::BIGINT AS trade_rows, coalesce(s.raw, 0) AS swap_rows,
       coalesce(t.records, 0) AS trades
FROM (SELECT unnest(range(d::TIMESTAMP, d + INTERVAL 1 DAY, INTERVAL 5 MINUTE)) AS slice_start
      FROM (SELECT block_time::DATE AS d FROM trades UNION SELECT block_time::DATE FROM swaps))
LEFT JOIN (SELECT time_bucket(INTERVAL 5 MINUTE, block_time) AS slice_start,
                  sum(copies) AS raw, count(*) AS records
           FROM trade_dedup GROUP BY 1) t USING (slice_start)
LEFT JOIN (SELECT time_bucket(INTERVAL 5 MINUTE, block_time) AS slice_start, count(*) AS raw
           FROM swaps GROUP BY 1) s USING (slice_start)
