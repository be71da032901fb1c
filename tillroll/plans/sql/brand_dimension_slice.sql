-- Reference result of the brand dimension slice report, in DuckDB SQL over the five extracts.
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
SELECT phase, location_key, location_name, brand, toast_loc_id, qu_store_code FROM (
    SELECT 'before' AS phase, 0 AS o, location_key, location_name, brand, toast_loc_id,
           CAST(NULL AS VARCHAR) AS qu_store_code
    FROM dim_locations WHERE brand = 'Lantern Noodle'
    UNION ALL
    SELECT 'after', 1, location_key, location_name, brand, toast_loc_id, qu_store_code
    FROM dim WHERE brand = 'Lantern Noodle'
)
ORDER BY o, location_key;
