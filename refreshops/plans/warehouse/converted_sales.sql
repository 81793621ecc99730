-- The loaded sales without their ids, which depend on the files that they were staged in.
SELECT date_trunc('second', sale_date + INTERVAL 500 MILLISECOND) AS sale_date,
       round(amount, 2)::DECIMAL(10, 2) AS amount, created_at
FROM sales_staging
WHERE amount IS NULL OR abs(amount) < 99999999.995
