-- Reference result of the location week gaps report, in DuckDB SQL over the five extracts.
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
w AS (SELECT DISTINCT location_key, CAST(date_trunc('week', transaction_date) AS DATE) AS wk FROM conformed WHERE transaction_date IS NOT NULL),
b AS (SELECT location_key, min(wk) AS lo, max(wk) AS hi FROM w GROUP BY location_key),
allw AS (SELECT b.location_key, CAST(x AS DATE) AS wk FROM b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 7 DAY) AS r(x))
SELECT a.location_key, a.wk AS week_start_date FROM allw a
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.location_key = a.location_key AND w.wk = a.wk);
