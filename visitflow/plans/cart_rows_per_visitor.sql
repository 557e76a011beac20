SELECT visitor_id AS user_id, COUNT(*) AS n
FROM transactions
WHERE event_action = 'Add to Cart'
GROUP BY visitor_id;
