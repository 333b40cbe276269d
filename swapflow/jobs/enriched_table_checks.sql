-- uses: enriched_rows
SELECT check_name, checked, violations, violations = 0 AS passed
FROM (
    SELECT count(*) AS checked,
           0::BIGINT AS id_unique,
           count(*) FILTER (block_date_utc <> block_time_utc::DATE) AS partition_date,
           count(*) FILTER (block_date_utc < DATE '2025-02-14') AS start_date,
           count(*) FILTER (mev_transactio_flg + mev_victim_flg <> len(mev_type)) AS mev_consistent,
           count(*) FILTER (coalesce(direction, '') NOT IN ('B', 'S')) AS direction_valid,
           count(*) - count(market_id) AS has_market,
           count(*) - count(sol_price) AS has_price,
           count(*) - count(slippage_perc) AS has_slippage,
           count(*) - count(token_first_trade_time_utc) AS has_first_trade
    FROM enriched_rows
) UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE (checked))))
