-- uses: price_load
SELECT block_date_utc, minute_utc, sol_price
FROM (SELECT d AS block_date_utc,
             unnest(range(d::TIMESTAMP, d + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS minute_utc
      FROM (SELECT DISTINCT block_time::DATE AS d FROM trades))
LEFT JOIN price_load USING (minute_utc)
