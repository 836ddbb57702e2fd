-- uses: classified
SELECT rank() OVER (ORDER BY abs(difference) DESC) AS anomaly_rank, platform, order_row,
       settlement_row, order_id, total, settled_amount, difference, classification
FROM classified
WHERE abs(difference) > 2
