-- uses: classified
SELECT platform, order_month,
       row_number() OVER (
           PARTITION BY platform, order_month ORDER BY abs(difference) DESC, order_row
       )::INTEGER AS review_rank,
       order_row, order_id, settlement_row, difference, class_code, anomaly_count
FROM (
    SELECT *, date_trunc('month', order_day)::DATE AS order_month,
           count(*) OVER (PARTITION BY platform, order_row) AS anomaly_count
    FROM classified
    WHERE abs(difference) > 2
    QUALIFY row_number() OVER (
        PARTITION BY platform, order_row ORDER BY abs(difference) DESC, settlement_row
    ) = 1
)
QUALIFY review_rank <= 20
