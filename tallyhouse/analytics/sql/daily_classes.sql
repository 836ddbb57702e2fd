-- uses: classified
SELECT *, CASE WHEN order_day IS NOT NULL
               THEN sum(missing_count + pending_count) OVER week / sum(row_count) OVER week
          END AS trouble_rate_7d
FROM (
    SELECT platform, order_day, count(*) AS row_count,
           count(*) FILTER (class_code = 'matched') AS matched_count,
           count(*) FILTER (class_code = 'fee') AS fee_count,
           count(*) FILTER (class_code = 'pending') AS pending_count,
           count(*) FILTER (class_code = 'missing') AS missing_count,
           coalesce(sum(abs(difference)) FILTER (class_code = 'missing'), 0) AS missing_amount
    FROM classified
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY platform ORDER BY order_day RANGE INTERVAL 6 DAY PRECEDING)
