-- uses: price_page_elements
SELECT page_id, fetched_at,
       CASE WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'empty'
            WHEN json_type(document) = 'OBJECT' THEN 'error'
            WHEN json_type(document) = 'ARRAY' THEN 'bad_bars'
            ELSE 'malformed' END AS reason,
       try_cast(regexp_extract(document ->> '$.code', '^[+-]?\d+$') AS BIGINT) AS error_code,
       if(json_type(document, '$.msg') IN ('OBJECT', 'ARRAY'), NULL, document ->> '$.msg')
           AS error_message,
       coalesce(faults, 0) AS bad_bars
FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM price_pages)
LEFT JOIN (SELECT page_id, count(*) AS faults FROM price_page_elements WHERE NOT is_bar GROUP BY 1)
    USING (page_id)
WHERE reason <> 'bad_bars' OR bad_bars > 0
