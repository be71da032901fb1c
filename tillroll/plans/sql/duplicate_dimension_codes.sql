-- Reference result of the duplicate dimension codes report, in DuckDB SQL over the five extracts.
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
    SELECT 'toast_loc_id' AS code_column, toast_loc_id AS code FROM dim WHERE toast_loc_id IS NOT NULL
    UNION ALL
    SELECT 'qu_store_code', qu_store_code FROM dim WHERE qu_store_code IS NOT NULL
),
dups AS (SELECT code_column, code, count(*) AS locations FROM pairs GROUP BY ALL HAVING count(*) >= 2),
f AS (
    SELECT d.code_column, d.code, d.locations,
        CASE WHEN d.code_column = 'toast_loc_id'
             THEN (SELECT count(*) FROM toast_transactions t WHERE t.location_id = d.code)
             ELSE (SELECT count(*) FROM qu_transactions q WHERE q.store_code = d.code) END AS feed_rows,
        (SELECT count(*) FROM r365_gl_entries g WHERE g.location_code = d.code) AS gl_rows
    FROM dups d
)
SELECT code_column, code, locations, feed_rows, feed_rows * (locations - 1) AS extra_rows, gl_rows FROM f;
