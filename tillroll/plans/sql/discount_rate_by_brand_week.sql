-- Reference result of the discount rate by brand week report, in DuckDB SQL over the five extracts.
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
    SELECT d.brand, t.transaction_date AS dt, t.net_sales + t.discount_amount AS gross, t.discount_amount AS deduction
    FROM toast_transactions t JOIN dim d ON d.toast_loc_id = t.location_id
    UNION ALL
    SELECT d.brand, q.order_date, q.gross_sales, q.promo_deductions
    FROM qu_transactions q JOIN dim d ON d.qu_store_code = q.store_code
),
s AS (
    SELECT brand, CAST(date_trunc('week', dt) AS DATE) AS week_start_date, CAST(sum(gross) AS DECIMAL(38,2)) AS gross,
           CAST(sum(deduction) AS DECIMAL(38,2)) AS deductions
    FROM rows WHERE dt IS NOT NULL AND gross IS NOT NULL AND deduction IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN gross <> 0 THEN CAST(deductions AS DOUBLE) / CAST(gross AS DOUBLE) END AS discount_rate FROM s;
