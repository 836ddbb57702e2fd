-- uses: order_states
WITH earlier_rows AS (
    SELECT platform, o.order_id, total::DECIMAL(19, 4) - platform_fee AS net,
           abs(net - coalesce(settled_amount, 0)) AS size,
           CASE WHEN settlement_row IS NULL THEN 4
                WHEN size > 2 THEN 3
                WHEN channel_fee > 0 AND abs(size - channel_fee) <= 0.01 THEN 2
                WHEN size < 2 THEN 1
                ELSE 3 END AS gravity
    FROM (
        FROM lines WHERE loaded_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY platform, order_id ORDER BY row_no) = 1
    ) o
    LEFT JOIN (FROM ledger WHERE loaded_at < TIMESTAMPTZ '2026-05-01 00:00:00+00') l
        ON o.order_id IS NOT DISTINCT FROM l.order_id
),
earlier AS (
    SELECT platform, order_id, net, ['matched', 'fee', 'pending', 'missing'][max(gravity)] AS state
    FROM earlier_rows
    GROUP BY ALL
)
SELECT later.platform, coalesce(earlier.state, 'absent') AS earlier_state,
       later.class_code AS later_state, count(*) AS order_count,
       count(*) FILTER (net <> later.expected_net) AS restated_count,
       sum(later.expected_net) AS expected_net
FROM order_states later
LEFT JOIN earlier
    ON earlier.platform = later.platform AND earlier.order_id IS NOT DISTINCT FROM later.order_id
GROUP BY ALL
