-- uses: orphans, first_lines
WITH listing AS (FROM orphans WHERE contains(order_id, ';')),
pieces AS (
    SELECT DISTINCT settlement_row, trim(unnest(string_split(order_id, ';')), ' ') AS piece
    FROM listing
)
SELECT *, expected_net - settled_amount AS difference,
       named_count > 0 AND found_count = named_count AND abs(difference) < 2 AS balanced
FROM (
    SELECT l.settlement_row, count(DISTINCT piece) AS named_count,
           count(DISTINCT o.order_id) AS found_count,
           coalesce(sum(expected_net), 0) AS expected_net, settled_amount
    FROM listing l
    LEFT JOIN pieces p ON p.settlement_row = l.settlement_row AND piece <> ''
    LEFT JOIN first_lines o ON o.order_id = piece
    GROUP BY ALL
)
