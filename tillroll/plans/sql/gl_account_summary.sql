-- Reference result of the gl account summary report, in DuckDB SQL over the five extracts.
SELECT account_code, CASE WHEN account_code BETWEEN 5000 AND 5999 THEN 'cogs' WHEN account_code BETWEEN 6000 AND 6999 THEN 'labor' ELSE 'other' END AS family, count(*) AS postings,
       count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
       count(*) FILTER (WHERE amount > 0) AS credits
FROM r365_gl_entries
GROUP BY account_code;
