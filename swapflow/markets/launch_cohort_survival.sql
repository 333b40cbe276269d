-- uses: trade_dedup, first_trades_append
SELECT launch_date, (block_time::DATE - launch_date)::INTEGER AS age_days, cohort_coins,
       count(DISTINCT coin) AS active_coins, active_coins / cohort_coins AS active_share,
       count(DISTINCT signing_wallet) AS wallets,
       coalesce(sum(abs(lamports::HUGEINT)), 0)::DECIMAL(38, 0) AS lamports
FROM trade_dedup
JOIN (SELECT coin, token_first_trade_dt AS launch_date,
             count(*) OVER (PARTITION BY token_first_trade_dt) AS cohort_coins
      FROM first_trades_append) USING (coin)
WHERE age_days >= 0
GROUP BY 1, 2, 3
