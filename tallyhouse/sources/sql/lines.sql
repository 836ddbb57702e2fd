-- uses: raw_lines, null_tokens
SELECT platform, platform_rank, row_no, shop_id, loaded_at, created_at, status, gateway,
       CASE WHEN COLUMNS('^(order_id|sku|payout_id)$') NOT IN (FROM null_tokens)
            THEN COLUMNS('^(order_id|sku|payout_id)$') END AS "\1",
       coalesce(try_cast(regexp_extract(
           COLUMNS('^(item_total|shipping|tax|total|platform_fee|fulfilment_fee)$'),
           '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
       ) AS DECIMAL(18, 4)), 0) AS "\1",
       CASE WHEN regexp_matches(created_at, '^\d{4}-\d\d-\d\d') AND created_at NOT LIKE '0000%'
            THEN try_cast(left(created_at, 10) AS DATE) END AS order_day
FROM raw_lines
