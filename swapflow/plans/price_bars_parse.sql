-- uses: price_page_elements
SELECT page_id, bar_index, epoch_ms(whole[1]) AS open_time,
       finite[2] AS open_price, finite[3] AS high_price, finite[4] AS low_price,
       finite[5] AS close_price, finite[6] AS volume, epoch_ms(whole[7]) AS close_time,
       finite[8] AS quote_volume, whole[9] AS trade_count,
       finite[10] AS taker_base_volume, finite[11] AS taker_quote_volume
FROM (
    SELECT *,
           [if(regexp_full_match(x, '[+-]?\d+'), try_cast(x AS BIGINT), NULL) FOR x IN v] AS whole,
           [if(isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), NULL) FOR x IN v] AS finite
    FROM price_page_elements
    WHERE is_bar
)
