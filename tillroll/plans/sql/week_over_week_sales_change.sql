-- Reference result of the week over week sales change report, in DuckDB SQL over the five extracts.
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
w AS (
    SELECT location_key, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start_date, CAST(sum(net_sales) AS DECIMAL(38,2)) AS net_sales
    FROM conformed WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT a.location_key, a.week_start_date, a.net_sales, p.net_sales AS prev_week_sales,
       CAST(a.net_sales - p.net_sales AS DECIMAL(38,2)) AS change,
       CASE WHEN p.net_sales <> 0 THEN CAST(a.net_sales - p.net_sales AS DOUBLE) / CAST(p.net_sales AS DOUBLE) END AS change_pct
FROM w a LEFT JOIN w p ON p.location_key = a.location_key AND p.week_start_date = a.week_start_date - 7;
