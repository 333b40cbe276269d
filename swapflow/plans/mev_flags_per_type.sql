-- uses: block_positions, sandwiched_trades
SELECT t.* EXCLUDE (place),
       coalesce(r.shift <> 0, false)::INTEGER AS mev_transactio_flg,
       coalesce(r.shift = 0, false)::INTEGER AS mev_victim_flg,
       coalesce(r.mev_type, '') AS mev_type
FROM block_positions t
LEFT JOIN (
    SELECT market_id, slot, block_time, s.place + shift AS place, shift, mev_type
    FROM (SELECT *, unnest([-1, 0, 1]) AS shift FROM sandwiched_trades) s
) r USING (market_id, slot, block_time, place)
