WITH RECURSIVE contacts AS (
    SELECT customer_id, list_transform(
               contact, lambda x: translate(trim(x, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           ) AS contact
    FROM (SELECT customer_id, unnest([[customer_email], [customer_street, customer_zipcode]]) AS contact
          FROM retail_customers)
), holders AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS first_id
    FROM contacts
    WHERE len(list_filter(contact, lambda x: x <> '')) = len(contact)
    QUALIFY first_id < customer_id
), links(customer_id, other_id) AS (
    SELECT customer_id, first_id FROM holders UNION SELECT first_id, customer_id FROM holders
), reached(origin, customer_id) AS (
    -- A group's lowest account shares no contact with a lower one, so only such accounts start a walk.
    SELECT customer_id, customer_id FROM retail_customers ANTI JOIN holders USING (customer_id)
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (customer_id)
)
SELECT customer_id, group_id, count(*) OVER whole_group AS group_size,
       bool_and(customer_id NOT IN (SELECT order_customer_id FROM retail_orders)) OVER whole_group AS group_inactive
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
WINDOW whole_group AS (PARTITION BY group_id)
