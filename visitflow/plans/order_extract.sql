-- The order side of the order join: each carted item variant with its visit.
SELECT
    order_date,
    order_id,
    user_id,
    item_sku,
    item_name,
    item_category_l1,
    item_category_l2,
    item_category_l3,
    item_price
FROM IDENTIFIER(:orders)
