-- Reference result of the assign location keys report, in DuckDB SQL over the five extracts.
WITH ranked AS (
    SELECT location_key, brand,
           row_number() OVER (PARTITION BY brand ORDER BY location_key) AS brand_seq,
           CASE WHEN brand = 'Ridgeway Grill' THEN 0 WHEN brand = 'Lantern Noodle' THEN 1
                WHEN brand = 'Marrow Bakehouse' THEN 2 WHEN brand IS NULL THEN 4 ELSE 3 END AS brand_rank
    FROM dim_locations
)
SELECT location_key, brand,
       row_number() OVER (ORDER BY brand_rank, brand, location_key) AS new_key,
       brand_seq,
       CASE WHEN brand = 'Ridgeway Grill' THEN 'LOC-' || lpad(CAST(brand_seq AS VARCHAR), CAST(greatest(2, length(CAST(brand_seq AS VARCHAR))) AS INTEGER), '0')
            WHEN brand = 'Lantern Noodle' THEN 'STR-B' || lpad(CAST(brand_seq AS VARCHAR), CAST(greatest(2, length(CAST(brand_seq AS VARCHAR))) AS INTEGER), '0')
       END AS source_code
FROM ranked;
