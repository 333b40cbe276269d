-- uses: mev_flags
SELECT len(abs(lamports::HUGEINT)::VARCHAR)::INTEGER AS size_digits,
       len(native_before::VARCHAR)::INTEGER AS depth_digits, direction,
       count(*) AS row_count, sum(mev_victim_flg)::BIGINT AS victims,
       avg(mev_victim_flg) AS victim_rate
FROM mev_flags
WHERE mev_transactio_flg = 0 AND lamports <> 0 AND native_before > 0
GROUP BY 1, 2, 3
