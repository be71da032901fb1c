-- Reference result of the ledger orphan costs report, in DuckDB SQL over the five extracts.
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
SELECT location_code, CASE WHEN account_code BETWEEN 5000 AND 5999 THEN 'cogs' WHEN account_code BETWEEN 6000 AND 6999 THEN 'labor' ELSE 'other' END AS family, count(*) AS postings, CAST(-sum(amount) AS DECIMAL(38,2)) AS cost
FROM r365_gl_entries g
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.toast_loc_id = g.location_code OR d.qu_store_code = g.location_code)
GROUP BY ALL;
