-- uses: lines
SELECT * RENAME (row_no AS order_row), total::DECIMAL(19, 4) - platform_fee AS expected_net
FROM lines
QUALIFY row_number() OVER (PARTITION BY platform, order_id ORDER BY row_no) = 1
