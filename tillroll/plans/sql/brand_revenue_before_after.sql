-- Reference result of the brand revenue before after report, in DuckDB SQL over the five extracts.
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
)
SELECT 'before' AS phase, CAST(NULL AS VARCHAR) AS brand, count(*) AS transactions,
       CAST(sum(gross_sales - promo_deductions) AS DECIMAL(38,2)) AS net_sales
FROM qu_transactions
UNION ALL
SELECT 'after', d.brand, count(*), CAST(sum(q.gross_sales - q.promo_deductions) AS DECIMAL(38,2))
FROM qu_transactions q LEFT JOIN dim d ON d.qu_store_code = q.store_code
GROUP BY d.brand;
