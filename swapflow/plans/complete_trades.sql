-- uses: trade_dedup
SELECT *, abs(coin_amount::HUGEINT) AS tokens, abs(lamports::HUGEINT) AS cash
FROM trade_dedup
WHERE direction IN ('B', 'S') AND coin_amount IS NOT NULL AND lamports IS NOT NULL
