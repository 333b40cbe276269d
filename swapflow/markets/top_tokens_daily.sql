-- uses: trade_dedup, price_load
WITH volumes AS (
    SELECT block_time::DATE AS block_date_utc, coin, sum(abs(lamports::HUGEINT)) AS cash,
           count(DISTINCT signing_wallet) AS wallets,
           coalesce(sum(abs(lamports / 1e9) * sol_price), 0) AS usdt_volume
    FROM trade_dedup LEFT JOIN price_load ON minute_utc = date_trunc('minute', block_time)
    WHERE lamports IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY block_date_utc ORDER BY cash DESC, coin) AS nth,
           cash / nullif(sum(cash) OVER (PARTITION BY block_date_utc), 0) AS volume_share
    FROM volumes
)
SELECT t.block_date_utc, t.nth::INTEGER AS volume_rank, t.coin, t.cash::DECIMAL(38, 0) AS lamports,
       t.wallets, t.usdt_volume, t.volume_share, y.nth::INTEGER AS previous_rank
FROM ranked t
LEFT JOIN ranked y ON y.coin = t.coin AND y.block_date_utc = t.block_date_utc - 1
WHERE t.nth <= 10
