-- uses: trade_dedup
SELECT DISTINCT coin, block_time, count(*) OVER trailing_hour AS trades_1h,
       (sum(if(direction = 'B', cash, 0)) OVER trailing_hour)::DECIMAL(38, 0) AS buy_lamports_1h,
       (sum(if(direction = 'S', cash, 0)) OVER trailing_hour)::DECIMAL(38, 0) AS sell_lamports_1h,
       sum(if(direction = 'B', cash, 0)) OVER trailing_hour
           / nullif(sum(cash) OVER trailing_hour, 0) AS buy_share
FROM (SELECT *, abs(lamports::HUGEINT) AS cash FROM trade_dedup)
WHERE direction IN ('B', 'S') AND cash IS NOT NULL
WINDOW trailing_hour AS (
    PARTITION BY coin ORDER BY epoch_us(block_time)
    RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
