-- Reference result of the crosswalk validation report, in DuckDB SQL over the five extracts.
WITH per_code AS (
    SELECT qu_store_code, count(DISTINCT location_key) + max(CASE WHEN location_key IS NULL THEN 1 ELSE 0 END) AS keys
    FROM qu_location_crosswalk WHERE qu_store_code IS NOT NULL GROUP BY qu_store_code
),
per_key AS (
    SELECT x.location_key, count(*) AS rows,
           count(DISTINCT x.qu_store_code) + max(CASE WHEN x.qu_store_code IS NULL THEN 1 ELSE 0 END) AS distinct_codes,
           bool_or(x.qu_store_code IS NULL) AS has_null_code,
           coalesce(bool_or(p.keys > 1), false) AS code_shared
    FROM qu_location_crosswalk x LEFT JOIN per_code p ON p.qu_store_code = x.qu_store_code
    GROUP BY x.location_key
)
SELECT location_key, rows, distinct_codes,
       EXISTS (SELECT 1 FROM dim_locations d WHERE d.location_key = per_key.location_key) AS in_dimension,
       has_null_code, code_shared
FROM per_key
WHERE rows > 1 OR distinct_codes > 1 OR has_null_code OR code_shared
   OR NOT EXISTS (SELECT 1 FROM dim_locations d WHERE d.location_key = per_key.location_key);
