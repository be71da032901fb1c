-- Reference result of the null amount rows report, in DuckDB SQL over the five extracts.
SELECT feed, source_code, count(*) AS rows, count(*) FILTER (WHERE amount IS NULL) AS null_rows
FROM (
    SELECT 'toast' AS feed, location_id AS source_code, CAST(net_sales AS DECIMAL(13,2)) AS amount FROM toast_transactions
    UNION ALL
    SELECT 'qu', store_code, gross_sales - promo_deductions FROM qu_transactions
    UNION ALL
    SELECT 'gl', location_code, amount FROM r365_gl_entries
)
GROUP BY ALL
HAVING count(*) FILTER (WHERE amount IS NULL) > 0;
