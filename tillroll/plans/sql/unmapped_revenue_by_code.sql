-- Reference result of the unmapped revenue by code report, in DuckDB SQL over the five extracts.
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
    SELECT 'toast' AS feed, location_id AS source_code, transaction_date AS d, CAST(net_sales AS DECIMAL(13,2)) AS net,
           NOT EXISTS (SELECT 1 FROM dim x WHERE x.toast_loc_id = t.location_id) AS orphan
    FROM toast_transactions t
    UNION ALL
    SELECT 'qu', store_code, order_date, gross_sales - promo_deductions,
           NOT EXISTS (SELECT 1 FROM dim x WHERE x.qu_store_code = q.store_code)
    FROM qu_transactions q
),
totals AS (SELECT feed, sum(net) AS feed_net FROM rows GROUP BY feed),
o AS (
    SELECT feed, source_code, count(*) AS orphan_rows, CAST(sum(net) AS DECIMAL(38,2)) AS orphan_net_sales,
           min(d) AS first_date, max(d) AS last_date
    FROM rows WHERE orphan GROUP BY ALL
)
SELECT o.*, CASE WHEN t.feed_net <> 0 THEN CAST(o.orphan_net_sales AS DOUBLE) / CAST(t.feed_net AS DOUBLE) END AS share
FROM o JOIN totals t USING (feed);
