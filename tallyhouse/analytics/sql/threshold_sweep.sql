-- uses: classified
WITH thresholds AS (SELECT unnest([0.5, 1, 2, 5, 10])::DECIMAL(9, 2) AS threshold),
swept AS (
    SELECT threshold, abs(difference) AS size,
           CASE WHEN NOT has_settlement THEN 'missing'
                WHEN size > threshold THEN 'pending'
                WHEN channel_fee > 0 AND abs(size - channel_fee) <= 0.01 THEN 'fee'
                WHEN size < threshold THEN 'matched'
                ELSE 'pending' END AS class_code
    FROM (SELECT *, unnest((SELECT list(threshold) FROM thresholds)) AS threshold FROM classified)
)
SELECT threshold, class_code, count(size) AS row_count,
       count(*) FILTER (size > threshold) AS anomaly_count, coalesce(sum(size), 0) AS abs_amount
FROM (SELECT threshold, unnest(['missing', 'pending', 'fee', 'matched']) AS class_code FROM thresholds)
LEFT JOIN swept USING (threshold, class_code)
GROUP BY threshold, class_code
