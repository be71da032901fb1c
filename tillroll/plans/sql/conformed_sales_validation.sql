-- Reference result of the conformed sales validation report, in DuckDB SQL over the five extracts.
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
v AS (
    SELECT
        (SELECT count(*) FROM toast_transactions) AS toast_rows,
        (SELECT count(*) FROM qu_transactions) AS qu_rows,
        (SELECT count(*) FROM conformed) AS conformed_rows,
        (SELECT count(*) FROM toast_transactions t WHERE NOT EXISTS
            (SELECT 1 FROM dim d WHERE d.toast_loc_id = t.location_id)) AS toast_orphans,
        (SELECT count(*) FROM qu_transactions q WHERE NOT EXISTS
            (SELECT 1 FROM dim d WHERE d.qu_store_code = q.store_code)) AS qu_orphans,
        (SELECT CAST(sum(net_sales) AS DECIMAL(38,2)) FROM toast_transactions) AS toast_net,
        (SELECT CAST(sum(gross_sales - promo_deductions) AS DECIMAL(38,2)) FROM qu_transactions) AS qu_net,
        (SELECT CAST(sum(net_sales) AS DECIMAL(38,2)) FROM conformed) AS conformed_net
)
SELECT *,
       CAST(coalesce(toast_net, 0) + coalesce(qu_net, 0) - coalesce(conformed_net, 0) AS DECIMAL(38,2)) AS difference,
       conformed_rows = toast_rows + qu_rows AS rows_balanced,
       coalesce(toast_net, 0) + coalesce(qu_net, 0) - coalesce(conformed_net, 0) = 0 AS amounts_balanced
FROM v;
