-- Reference result of the load extracts report, in DuckDB SQL over the five extracts.
SELECT 'dim_locations' AS table_name, count(*) AS row_count FROM dim_locations
UNION ALL SELECT 'qu_location_crosswalk', count(*) FROM qu_location_crosswalk
UNION ALL SELECT 'toast_transactions', count(*) FROM toast_transactions
UNION ALL SELECT 'qu_transactions', count(*) FROM qu_transactions
UNION ALL SELECT 'r365_gl_entries', count(*) FROM r365_gl_entries;
