-- uses: price_load, price_bars_parse
SELECT * FROM price_load
JOIN (SELECT date_trunc('minute', open_time) AS minute_utc, count(DISTINCT page_id) AS pages
      FROM price_bars_parse GROUP BY 1) USING (minute_utc)
