WITH order_events AS (
    SELECT order_id, order_status, false AS is_deleted, NULL AS changed_at, NULL AS update_id FROM shop_orders
    UNION
    SELECT order_id, CASE WHEN change_type <> 'delete' THEN order_status END, change_type = 'delete',
           changed_at, update_id
    FROM order_updates
), starts AS (
    SELECT *
    FROM order_events
    WINDOW earlier AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id)
    QUALIFY lag(is_deleted) OVER earlier IS DISTINCT FROM is_deleted
         OR lag(order_status) OVER earlier IS DISTINCT FROM order_status
)
SELECT order_id, row_number() OVER in_time::INT AS version, order_status, is_deleted,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id)
