-- uses: trading_minutes, trade_dedup
SELECT gap_start, gap_end, minutes, count(signature) AS trades,
       coalesce(sum(abs(lamports::HUGEINT)), 0)::DECIMAL(38, 0) AS lamports
FROM (
    SELECT min(minute_utc) AS gap_start, max(minute_utc) + INTERVAL 1 MINUTE AS gap_end,
           count(*) AS minutes
    FROM (SELECT minute_utc, minute_utc - to_minutes(row_number() OVER (ORDER BY minute_utc)) AS gap
          FROM trading_minutes WHERE sol_price IS NULL)
    GROUP BY gap
)
LEFT JOIN trade_dedup ON block_time >= gap_start AND block_time < gap_end
GROUP BY ALL
