-- The enriched table without transaction_id, whose spelling is free.
-- uses: measured_trades, coin_times
SELECT block_time::DATE AS block_date_utc, block_time AS block_time_utc,
       block_time + INTERVAL 3 HOUR AS block_time_gtm3,
       m.* EXCLUDE (block_time, mev_transactio_flg, mev_victim_flg, mev_type),
       first_time::DATE AS token_first_trade_dt, first_time AS token_first_trade_time_utc,
       mev_transactio_flg, mev_victim_flg, mev_type
FROM measured_trades m LEFT JOIN coin_times USING (coin)
