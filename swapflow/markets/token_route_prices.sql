WITH RECURSIVE last_swaps AS (
    SELECT base_coin, quote_coin, base_pool_balance_after AS base, quote_pool_balance_after AS quote
    FROM swaps
    WHERE base_coin <> quote_coin AND base > 0 AND quote > 0
    QUALIFY row_number() OVER (
        PARTITION BY least(base_coin, quote_coin), greatest(base_coin, quote_coin)
        ORDER BY (block_time, signature, market_id, base_coin, base, quote) DESC) = 1
), rates AS (
    SELECT base_coin AS coin, quote_coin AS via, quote / base AS rate FROM last_swaps
    UNION ALL
    SELECT quote_coin, base_coin, base / quote FROM last_swaps
), routes(coin, hops, via, lamports_per_unit) USING KEY (coin) AS (
    SELECT 'So11111111111111111111111111111111111111112', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT rates.coin, min(routes.hops) + 1, min(rates.via),
           arg_min(routes.lamports_per_unit * rate, rates.via)
    FROM routes JOIN rates ON rates.via = routes.coin
    WHERE rates.coin NOT IN (SELECT coin FROM recurring.routes)
    GROUP BY rates.coin
)
SELECT * FROM (SELECT DISTINCT coin FROM rates) LEFT JOIN routes USING (coin)
