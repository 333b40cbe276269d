-- uses: trade_dedup
SELECT date_trunc('second', block_time) AS boundary, count(*) AS trades,
       count(DISTINCT signing_wallet) AS wallets,
       coalesce(sum(abs(lamports::HUGEINT)), 0)::DECIMAL(38, 0) AS lamports,
       boundary = boundary::DATE AS at_midnight
FROM trade_dedup
WHERE minute(block_time) % 5 = 0 AND second(block_time) = 0
GROUP BY boundary
