-- Reference result of the account name variants report, in DuckDB SQL over the five extracts.
SELECT account_code,
       count(DISTINCT account_name) + max(CASE WHEN account_name IS NULL THEN 1 ELSE 0 END) AS name_count,
       list_sort(list_distinct(list(account_name))) AS variants,
       count(*) AS postings
FROM r365_gl_entries
GROUP BY account_code
HAVING count(DISTINCT account_name) + max(CASE WHEN account_name IS NULL THEN 1 ELSE 0 END) >= 2;
