SELECT page_id, fetched_at, bar_index::INTEGER AS bar_index, v,
       coalesce(len(v) = 12 AND regexp_full_match(v[1], '[+-]?\d+'), false) AS is_bar
FROM (
    SELECT *, json_extract_string(element, '$[*]') AS v
    FROM (
        SELECT page_id, fetched_at,
               unnest(elements) AS element, generate_subscripts(elements, 1) AS bar_index
        FROM (SELECT *, json_extract(if(json_valid(body), body, '[]'), '$[*]') AS elements
              FROM price_pages)
    )
)
