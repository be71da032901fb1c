-- Reference result of the ledger daily by code report, in DuckDB SQL over the five extracts.
SELECT location_code, posting_date, CASE WHEN account_code BETWEEN 5000 AND 5999 THEN 'cogs' WHEN account_code BETWEEN 6000 AND 6999 THEN 'labor' ELSE 'other' END AS family, count(*) AS postings,
       CAST(-sum(amount) AS DECIMAL(38,2)) AS cost
FROM r365_gl_entries
GROUP BY ALL;
