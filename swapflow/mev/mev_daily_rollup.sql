-- uses: mev_flags, price_load
SELECT coalesce(d, 'all') AS day_label, coalesce(r, 'all') AS mev_role, count(*) AS row_count,
       count(DISTINCT signing_wallet) AS wallets,
       coalesce(sum(abs(lamports / 1e9)), 0) AS sol_volume,
       coalesce(sum(abs(lamports / 1e9) * sol_price), 0) AS usdt_volume,
       count(*) - count(sol_price) AS unpriced
FROM (SELECT *, strftime(block_time, '%Y-%m-%d') AS d,
             CASE WHEN mev_victim_flg = 1 THEN 'victim'
                  WHEN mev_transactio_flg = 1 THEN 'attacker' ELSE 'other' END AS r
      FROM mev_flags)
LEFT JOIN price_load ON minute_utc = date_trunc('minute', block_time)
GROUP BY CUBE (d, r)
HAVING count(*) > 0
