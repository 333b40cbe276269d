-- uses: measured_trades
SELECT * EXCLUDE (mev_transactio_flg, mev_victim_flg, mev_type) FROM measured_trades
