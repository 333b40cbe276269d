-- uses: mev_flags, coin_times
SELECT CASE WHEN first_time IS NULL OR block_time < first_time THEN 'unknown'
            WHEN block_time < first_time + INTERVAL 60 SECOND THEN 'minute'
            WHEN block_time < first_time + INTERVAL 1 HOUR THEN 'hour'
            WHEN block_time < first_time + INTERVAL 24 HOUR THEN 'day'
            WHEN block_time < first_time + INTERVAL 168 HOUR THEN 'week'
            ELSE 'older' END AS age_band,
       count(*) AS row_count, count(DISTINCT coin) AS coins,
       sum(mev_victim_flg)::BIGINT AS victims, avg(mev_victim_flg) AS victim_rate,
       coalesce(sum(size), 0)::DECIMAL(38, 0) AS lamports,
       coalesce(sum(size * mev_victim_flg), 0)::DECIMAL(38, 0) AS victim_lamports
FROM (SELECT *, abs(lamports::HUGEINT) AS size FROM mev_flags)
LEFT JOIN coin_times USING (coin)
GROUP BY 1
