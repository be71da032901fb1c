-- Reference result of the daily sales by source code report, in DuckDB SQL over the five extracts.
SELECT feed, source_code, transaction_date, count(*) AS transactions,
       CAST(sum(net) AS DECIMAL(38,2)) AS net_sales
FROM (
    SELECT 'toast' AS feed, location_id AS source_code, transaction_date, CAST(net_sales AS DECIMAL(13,2)) AS net
    FROM toast_transactions
    UNION ALL
    SELECT 'qu', store_code, order_date, gross_sales - promo_deductions FROM qu_transactions
)
GROUP BY ALL;
