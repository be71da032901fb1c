-- Reference result of the add source key column report, in DuckDB SQL over the five extracts.
SELECT *, CAST(NULL AS VARCHAR) AS qu_store_code FROM dim_locations;
