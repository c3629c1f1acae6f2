SELECT customer_id,
       array_to_string(list_transform(
           [customer_id::VARCHAR, customer_fname, customer_lname, customer_email, customer_password,
            customer_street, customer_city, customer_state, customer_zipcode],
           lambda x: CASE WHEN x IS NULL THEN ''
                          WHEN x = '' OR regexp_matches(x, '[,"\r\n]') THEN '"' || replace(x, '"', '""') || '"'
                          ELSE x END
       ), ',') AS text_line
FROM retail_customers
