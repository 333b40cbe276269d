-- uses: mev_flags
SELECT block_date_utc, mev_role, count(*) AS transactions, sum(paid)::DECIMAL(38, 0) AS total_fee,
       list(paid ORDER BY paid)[(count(*) * 50 + 99) // 100]::DECIMAL(38, 0) AS p50_fee,
       list(paid ORDER BY paid)[(count(*) * 90 + 99) // 100]::DECIMAL(38, 0) AS p90_fee,
       avg(used / nullif(allowed, 0)) AS mean_gas_share
FROM (
    SELECT min(block_time)::DATE AS block_date_utc,
           CASE WHEN max(mev_transactio_flg) = 1 THEN 'attacker'
                WHEN max(mev_victim_flg) = 1 THEN 'victim' ELSE 'other' END AS mev_role,
           max(abs(fee::HUGEINT)) AS paid, max(abs(consumed_gas::HUGEINT)) AS used,
           max(abs(provided_gas_limit::HUGEINT)) AS allowed
    FROM mev_flags GROUP BY signature
)
WHERE paid IS NOT NULL
GROUP BY 1, 2
