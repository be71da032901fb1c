-- Reference result of the current week sales report, in DuckDB SQL over the five extracts.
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
bridge AS (
    SELECT DISTINCT code, location_key FROM (
        SELECT toast_loc_id AS code, location_key FROM dim WHERE toast_loc_id IS NOT NULL
        UNION ALL
        SELECT qu_store_code, location_key FROM dim WHERE qu_store_code IS NOT NULL
    )
),
ledger AS (
    SELECT b.location_key, d.brand, d.region, g.posting_date,
           CAST(date_trunc('week', g.posting_date) AS DATE) AS week_start_date,
           g.account_code, g.amount,
           CASE WHEN g.account_code BETWEEN 5000 AND 5999 THEN -g.amount END AS cogs_amount,
           CASE WHEN g.account_code BETWEEN 6000 AND 6999 THEN -g.amount END AS labor_amount
    FROM r365_gl_entries g
    JOIN bridge b ON b.code = g.location_code
    JOIN dim d ON d.location_key = b.location_key
),
cal AS (
    SELECT min(d) AS cal_start, max(d) AS cal_end FROM (
        SELECT transaction_date AS d FROM conformed
        UNION ALL
        SELECT posting_date FROM ledger
    )
),
anchor AS (SELECT CAST(date_trunc('week', cal_end) AS DATE) AS wk, cal_start, cal_end FROM cal)
SELECT c.location_key, a.wk AS week_start_date, CAST(sum(c.net_sales) AS DECIMAL(38,2)) AS net_sales
FROM conformed c, anchor a
WHERE c.transaction_date BETWEEN greatest(a.wk, a.cal_start) AND least(a.wk + 6, a.cal_end)
GROUP BY c.location_key, a.wk;
