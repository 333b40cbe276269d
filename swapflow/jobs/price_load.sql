-- uses: price_bars_parse
SELECT date_trunc('minute', open_time) AS minute_utc, close_price AS sol_price, page_id
FROM price_bars_parse JOIN price_pages USING (page_id)
QUALIFY row_number() OVER (
    PARTITION BY minute_utc ORDER BY fetched_at DESC, page_id DESC, bar_index DESC) = 1
