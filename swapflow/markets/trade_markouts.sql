-- uses: trade_best_match
WITH states AS (FROM trade_best_match WHERE native_after > 0 AND token_after > 0),
prices AS (
    SELECT market_id, block_time AS moment,
           last(native_after / 1e3 / token_after ORDER BY slot, tx_idx, native_after, token_after)
               AS price
    FROM states
    GROUP BY 1, 2
),
questions AS (
    SELECT *, block_time + to_seconds(horizon_seconds) AS moment,
           (SELECT max(block_time) FROM trades) AS last_trade
    FROM (SELECT *, unnest([60, 300, 3600]) AS horizon_seconds FROM states)
    WHERE coin_amount <> 0 AND lamports <> 0
)
SELECT signature, block_time, signing_wallet, market_id, direction, horizon_seconds,
       abs(lamports / 1e3 / coin_amount) AS trade_price,
       if(moment <= last_trade, price, NULL) AS later_price,
       if(direction = 'B', later_price / trade_price, trade_price / later_price) AS markout_ratio
FROM questions ASOF LEFT JOIN prices USING (market_id, moment)
