-- uses: classified
SELECT platform, order_row, settlement_row, order_id,
       round_even(total, 2)::DECIMAL(20, 2) AS total,
       round_even(platform_fee, 2)::DECIMAL(20, 2) AS platform_fee,
       round_even(expected_net, 2)::DECIMAL(20, 2) AS expected_net,
       round_even(settled_amount, 2)::DECIMAL(20, 2) AS settled_amount,
       round_even(channel_fee, 2)::DECIMAL(20, 2) AS channel_fee,
       round_even(difference, 2)::DECIMAL(20, 2) AS difference,
       classification, subtag,
       CASE class_code WHEN 'fee' THEN 'yellow' WHEN 'matched' THEN 'green' ELSE 'red' END AS highlight
FROM classified
