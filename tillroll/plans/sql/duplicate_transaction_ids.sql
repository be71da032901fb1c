-- Reference result of the duplicate transaction ids report, in DuckDB SQL over the five extracts.
SELECT 'toast' AS feed, CAST(transaction_id AS VARCHAR) AS id, sum(n) AS rows, count(*) AS distinct_rows,
       count(*) = 1 AS exact_repeat
FROM (SELECT *, count(*) AS n FROM toast_transactions GROUP BY ALL)
GROUP BY transaction_id
HAVING sum(n) >= 2
UNION ALL
SELECT 'qu' AS feed, CAST(order_id AS VARCHAR) AS id, sum(n) AS rows, count(*) AS distinct_rows,
       count(*) = 1 AS exact_repeat
FROM (SELECT *, count(*) AS n FROM qu_transactions GROUP BY ALL)
GROUP BY order_id
HAVING sum(n) >= 2
UNION ALL
SELECT 'gl' AS feed, CAST(entry_id AS VARCHAR) AS id, sum(n) AS rows, count(*) AS distinct_rows,
       count(*) = 1 AS exact_repeat
FROM (SELECT *, count(*) AS n FROM r365_gl_entries GROUP BY ALL)
GROUP BY entry_id
HAVING sum(n) >= 2;
