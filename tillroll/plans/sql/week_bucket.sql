-- Reference result of the week bucket report, in DuckDB SQL over the five extracts.
SELECT transaction_id, transaction_date, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start_date
FROM toast_transactions;
