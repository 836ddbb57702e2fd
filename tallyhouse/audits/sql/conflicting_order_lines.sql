-- uses: lines
SELECT platform, order_id, count(*) AS line_count,
       count(DISTINCT (total, platform_fee)) AS version_count,
       arg_min(total, row_no) AS first_total, arg_min(platform_fee, row_no) AS first_fee,
       arg_max(total, row_no) AS last_total, arg_max(platform_fee, row_no) AS last_fee,
       min(total) AS min_total, max(total) AS max_total
FROM lines
GROUP BY ALL
HAVING version_count > 1
