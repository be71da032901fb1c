-- Reference result of the mapping coverage report, in DuckDB SQL over the five extracts.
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
SELECT brand, 'toast_loc_id' AS code_column, count(*) AS locations, count(toast_loc_id) AS mapped,
       count(*) - count(toast_loc_id) AS still_missing
FROM dim GROUP BY brand
UNION ALL
SELECT brand, 'qu_store_code', count(*), count(qu_store_code), count(*) - count(qu_store_code)
FROM dim GROUP BY brand;
