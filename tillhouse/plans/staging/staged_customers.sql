-- Customers without a future signup, their texts tidied.
SELECT customer_id,
       trim(city, ' ') AS city,
       lower(trim(email, ' ')) AS email,
       trim(first_name, ' ') AS first_name,
       trim(last_name, ' ') AS last_name,
       signup_date
FROM raw_customers
WHERE customer_id IS NOT NULL AND coalesce(signup_date <= DATE '2026-09-15', true)
