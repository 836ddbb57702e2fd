-- uses: classified
SELECT platform, order_row, order_id, expected_net, count(settlement_row) AS settlement_count,
       arg_min(class_code, list_position(['missing', 'pending', 'fee', 'matched'], class_code))
           AS class_code,
       max(abs(difference)) AS max_abs_difference
FROM classified
GROUP BY ALL
