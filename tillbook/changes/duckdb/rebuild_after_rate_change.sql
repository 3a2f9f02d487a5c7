SELECT repriced.*, earlier.order_revenue AS revenue_before
FROM fact_orders__repriced AS repriced
JOIN fact_orders AS earlier ON earlier.transaction_id IS NOT DISTINCT FROM repriced.transaction_id
