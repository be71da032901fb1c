-- Reference result of the constraint violations report, in DuckDB SQL over the five extracts.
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
SELECT 'not_null' AS rule, 'location_key' AS column_name, count(*) FILTER (WHERE location_key IS NULL) AS violations FROM dim
UNION ALL
SELECT 'unique', 'location_key', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim GROUP BY location_key HAVING count(*) > 1)), 0)
UNION ALL SELECT 'max_length', 'location_name', count(*) FILTER (WHERE length(location_name) > 100) FROM dim
UNION ALL SELECT 'max_length', 'brand', count(*) FILTER (WHERE length(brand) > 50) FROM dim
UNION ALL SELECT 'max_length', 'region', count(*) FILTER (WHERE length(region) > 50) FROM dim
UNION ALL SELECT 'max_length', 'toast_loc_id', count(*) FILTER (WHERE length(toast_loc_id) > 20) FROM dim
UNION ALL SELECT 'max_length', 'qu_store_code', count(*) FILTER (WHERE length(qu_store_code) > 20) FROM dim
UNION ALL SELECT 'not_null', 'brand', count(*) FILTER (WHERE brand IS NULL) FROM dim;
