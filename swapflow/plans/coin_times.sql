-- uses: swap_sides
SELECT coin, listed_time, seen_time, coalesce(listed_time, seen_time) AS first_time,
       coalesce(listed_rows, 0) AS listed_rows
FROM (SELECT coin, min(token_first_trade_time_utc) AS listed_time, count(*) AS listed_rows
      FROM first_trades GROUP BY coin)
FULL JOIN (SELECT coin, min(block_time) AS seen_time FROM swap_sides GROUP BY coin) USING (coin)
