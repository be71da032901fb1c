-- Reference result of the near match orphan codes report, in DuckDB SQL over the five extracts.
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
orphans AS (
    SELECT 'toast' AS feed, location_id AS source_code, count(*) AS rows FROM toast_transactions t
    WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.toast_loc_id = t.location_id) GROUP BY ALL
    UNION ALL
    SELECT 'qu', store_code, count(*) FROM qu_transactions q
    WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.qu_store_code = q.store_code) GROUP BY ALL
    UNION ALL
    SELECT 'gl', location_code, count(*) FROM r365_gl_entries g
    WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.toast_loc_id = g.location_code OR d.qu_store_code = g.location_code)
    GROUP BY ALL
),
candidates AS (
    SELECT DISTINCT feed, code, location_key FROM (
        SELECT 'toast' AS feed, toast_loc_id AS code, location_key FROM dim WHERE toast_loc_id IS NOT NULL
        UNION ALL SELECT 'qu', qu_store_code, location_key FROM dim WHERE qu_store_code IS NOT NULL
        UNION ALL SELECT 'gl', toast_loc_id, location_key FROM dim WHERE toast_loc_id IS NOT NULL
        UNION ALL SELECT 'gl', qu_store_code, location_key FROM dim WHERE qu_store_code IS NOT NULL
    )
)
SELECT o.feed, o.source_code, c.location_key, c.code AS candidate_code, o.rows
FROM orphans o JOIN candidates c
  ON c.feed = o.feed AND upper(trim(c.code, ' ')) = upper(trim(o.source_code, ' '))
WHERE o.source_code IS NOT NULL AND o.source_code <> '' AND upper(trim(c.code, ' ')) <> '';
