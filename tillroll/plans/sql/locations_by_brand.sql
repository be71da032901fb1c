-- Reference result of the locations by brand report, in DuckDB SQL over the five extracts.
SELECT brand, count(*) AS locations FROM dim_locations GROUP BY brand;
