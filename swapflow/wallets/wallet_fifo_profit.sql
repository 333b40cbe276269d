-- Walks through each position one trade at a time, then overlaps sales with purchases.
-- uses: complete_trades
WITH RECURSIVE steps AS (
    SELECT signing_wallet, coin, direction, tokens, cash, row_number() OVER (
        PARTITION BY signing_wallet, coin ORDER BY slot, tx_idx, direction, tokens, cash) AS step
    FROM complete_trades WHERE tokens > 0
), walk AS (
    SELECT signing_wallet, coin, step, 0::HUGEINT AS bought, 0::HUGEINT AS used
    FROM steps WHERE step = 1
    UNION ALL
    SELECT signing_wallet, coin, step + 1, bought + if(direction = 'B', tokens, 0),
           if(direction = 'S', least(used + tokens, bought), used)
    FROM walk JOIN steps USING (signing_wallet, coin, step)
), matches AS (
    SELECT *, if(direction = 'S', least(tokens, bought - used),
                 greatest(least(tokens, used_in_all - bought), 0)) AS matched
    FROM (SELECT *, max(used) OVER (PARTITION BY signing_wallet, coin) AS used_in_all FROM walk)
    JOIN steps USING (signing_wallet, coin, step)
)
SELECT signing_wallet, coin,
       sum(if(direction = 'S', matched, 0))::DECIMAL(38, 0) AS matched_tokens,
       sum(if(direction = 'S', tokens - matched, 0))::DECIMAL(38, 0) AS uncovered_tokens,
       sum(if(direction = 'B', tokens - matched, 0))::DECIMAL(38, 0) AS open_tokens,
       sum(if(direction = 'S', cash / tokens * matched, 0)) / 1e9 AS proceeds_sol,
       sum(if(direction = 'B', cash / tokens * matched, 0)) / 1e9 AS cost_sol
FROM matches
GROUP BY 1, 2
