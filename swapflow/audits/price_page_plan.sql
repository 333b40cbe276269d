-- uses: trading_minutes
SELECT block_date_utc, page_no,
       epoch_ms(block_date_utc + if(page_no = 1, TIME '00:00:00', TIME '16:40:00')) AS start_ms,
       epoch_ms(block_date_utc + if(page_no = 1, TIME '16:40:00', TIME '23:59:59')) AS end_ms,
       count(*) AS minutes_wanted, count(sol_price) AS minutes_priced,
       count(sol_price) < count(*) AS refetch
FROM (SELECT *, if(minute_utc::TIME < TIME '16:40:00', 1, 2) AS page_no FROM trading_minutes)
GROUP BY block_date_utc, page_no
