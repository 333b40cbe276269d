-- uses: trade_dedup
WITH deals AS (
    SELECT coin, signing_wallet, block_time::DATE AS day,
           sum(if(direction = 'B', 1, -1) * abs(coin_amount::HUGEINT)) AS change
    FROM trade_dedup
    WHERE direction IN ('B', 'S') AND coin_amount IS NOT NULL
    GROUP BY ALL
),
balances AS (
    SELECT coin, block_date_utc, sum(change) AS balance,
           sum(if(day < block_date_utc, change, 0)) AS earlier,
           row_number() OVER (PARTITION BY coin, block_date_utc ORDER BY balance DESC) AS place
    FROM (SELECT DISTINCT coin, day AS block_date_utc FROM deals) JOIN deals USING (coin)
    WHERE day <= block_date_utc
    GROUP BY coin, block_date_utc, signing_wallet
)
SELECT coin, block_date_utc, count(*) FILTER (balance > 0) AS holders,
       count(*) FILTER (balance > 0 AND earlier <= 0) AS entered,
       count(*) FILTER (balance <= 0 AND earlier > 0) AS exited,
       sum(greatest(balance, 0))::DECIMAL(38, 0) AS held_tokens,
       (sum(balance) FILTER (balance > 0 AND place <= 10))::DOUBLE / held_tokens::DOUBLE
           AS top10_share
FROM balances
GROUP BY 1, 2
