-- uses: swap_sides
SELECT coin, min(block_time) AS token_first_trade_time_utc,
       min(block_time)::DATE AS token_first_trade_dt,
       first(market_id ORDER BY block_time, market_id) AS first_market_id,
       min(ingested_at) AS first_ingested_at
FROM swap_sides
WHERE coin NOT IN (SELECT coin FROM first_trades)
GROUP BY coin
