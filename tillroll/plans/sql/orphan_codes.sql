-- Reference result of the orphan codes report, in DuckDB SQL over the five extracts.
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
SELECT DISTINCT 'toast' AS feed, location_id AS source_code FROM toast_transactions t
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.toast_loc_id = t.location_id)
UNION
SELECT DISTINCT 'qu', store_code FROM qu_transactions q
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.qu_store_code = q.store_code)
UNION
SELECT DISTINCT 'gl', location_code FROM r365_gl_entries g
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.toast_loc_id = g.location_code OR d.qu_store_code = g.location_code);
