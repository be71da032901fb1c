-- Reference result of the accrue costs from sales report, in DuckDB SQL over the five extracts.
WITH xw AS (
    SELECT location_key, max(qu_store_code) AS qu_store_code
    FROM qu_location_crosswalk
    WHERE location_key IS NOT NULL
    GROUP BY location_key
),
dim AS (
    SELECT d.location_key, d.location_name, d.brand, d.region, d.toast_loc_id, x.qu_store_code
    FROM dim_locations d
    LEFT JOIN xw x ON x.location_key = d.location_key
),
conformed AS (
    SELECT d.location_key, d.brand, d.region, d.location_name, t.transaction_date,
           CAST(t.net_sales AS DECIMAL(13,2)) AS net_sales
    FROM toast_transactions t JOIN dim d ON d.toast_loc_id = t.location_id
    UNION ALL
    SELECT d.location_key, d.brand, d.region, d.location_name, q.order_date,
           q.gross_sales - q.promo_deductions
    FROM qu_transactions q JOIN dim d ON d.qu_store_code = q.store_code
),
daily AS (
    SELECT location_key, transaction_date AS d, sum(net_sales) AS s
    FROM conformed WHERE transaction_date IS NOT NULL
    GROUP BY ALL HAVING sum(net_sales) IS NOT NULL
),
rates AS (
    SELECT 5100 AS account_code, 'Food COGS' AS account_name, 28 AS base, 1 AS mult
    UNION ALL SELECT 6000, 'Labor - Hourly', 24, 3
)
SELECT CAST(location_key AS VARCHAR) || '-' || strftime(d, '%Y-%m-%d') || '-' || CAST(account_code AS VARCHAR) AS entry_id,
       location_key, account_code, account_name, d AS posting_date,
       CAST(-round(CAST(s AS DECIMAL(20,2)) * (CAST(base + (mult * location_key) % 7 AS DECIMAL(5,2)) * CAST(0.01 AS DECIMAL(3,2))), 2) AS DECIMAL(12,2)) AS amount
FROM daily, rates;
