-- The landed customer records, typed, and whether each is fit to load.
SELECT l.file_name, l.customer_id, l.city, l.email, l.first_name, l.last_name,
       try_cast(l.signup_date AS DATE) AS signup_date,
       coalesce(length(l.customer_id) <= 20, false)
           AND greatest(length(city), length(email), length(first_name), length(last_name), 0) <= 40
           AND (l.signup_date IS NULL
                OR regexp_full_match(l.signup_date, '\d{4}-\d\d-\d\d')
                   AND try_cast(l.signup_date AS DATE) IS NOT NULL) AS ok
FROM landing_customers l
