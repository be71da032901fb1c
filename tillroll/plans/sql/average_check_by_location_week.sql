-- Reference result of the average check by location week report, in DuckDB SQL over the five extracts.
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
rows AS (
    SELECT d.location_key, t.transaction_date AS dt, CAST(t.net_sales AS DECIMAL(13,2)) AS net, t.covers AS guests
    FROM toast_transactions t JOIN dim d ON d.toast_loc_id = t.location_id
    UNION ALL
    SELECT d.location_key, q.order_date, q.gross_sales - q.promo_deductions, q.guest_count
    FROM qu_transactions q JOIN dim d ON d.qu_store_code = q.store_code
),
s AS (
    SELECT location_key, CAST(date_trunc('week', dt) AS DATE) AS week_start_date, count(net) AS checks,
           CAST(sum(net) AS DECIMAL(38,2)) AS net_sales, CAST(sum(guests) AS BIGINT) AS guests
    FROM rows WHERE dt IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN checks <> 0 THEN CAST(net_sales AS DOUBLE) / checks END AS avg_check,
       CASE WHEN guests <> 0 THEN CAST(net_sales AS DOUBLE) / guests END AS net_per_guest
FROM s;
