-- uses: lines
SELECT platform, min(row_no) AS order_row, order_id, arg_min(total, row_no) AS total,
       arg_min(platform_fee, row_no) AS platform_fee, count(*) AS line_count,
       max(loaded_at) AS last_loaded_at
FROM lines
GROUP BY ALL
