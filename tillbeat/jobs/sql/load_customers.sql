SELECT ids[1] AS customer_id, f[2] AS customer_fname, f[3] AS customer_lname, f[4] AS customer_email,
       f[5] AS customer_password, f[6] AS customer_street, f[7] AS customer_city, f[8] AS customer_state,
       f[9] AS customer_zipcode
FROM quoted_customers
