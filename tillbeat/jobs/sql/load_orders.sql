SELECT * EXCLUDE (line_id),
       if(order_date[1:10] SIMILAR TO '\d{4}-\d\d-\d\d' AND order_date[1:4] <> '0000',
          try_cast(order_date[1:10] AS DATE), NULL) AS order_day,
       strftime(order_day, '%Y%m') AS month_key
FROM order_lines
