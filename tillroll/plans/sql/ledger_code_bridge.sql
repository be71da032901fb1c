-- Reference result of the ledger code bridge report, in DuckDB SQL over the five extracts.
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
pairs AS (
    SELECT toast_loc_id AS code, 'toast_loc_id' AS source_column, location_key FROM dim WHERE toast_loc_id IS NOT NULL
    UNION ALL
    SELECT qu_store_code, 'qu_store_code', location_key FROM dim WHERE qu_store_code IS NOT NULL
)
SELECT p.code, p.source_column, p.location_key,
       (SELECT count(DISTINCT location_key) FROM pairs p2 WHERE p2.code = p.code) AS code_locations
FROM pairs p;
