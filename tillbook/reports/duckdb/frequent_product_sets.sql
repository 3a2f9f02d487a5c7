WITH RECURSIVE baskets AS (SELECT count(DISTINCT transaction_id) AS n FROM basket_items),
occurrences AS (
  SELECT transaction_id, [product_sku] AS products FROM basket_items
  UNION ALL
  SELECT transaction_id, list_append(products, product_sku)
  FROM occurrences
  JOIN basket_items USING (transaction_id)
  WHERE product_sku > products[-1] AND len(products) < 5
  QUALIFY count(*) OVER (PARTITION BY products, product_sku) >= (SELECT greatest(5, n / 2000) FROM baskets)
)
SELECT products, len(products)::INT AS set_size, count(*) AS orders, count(*) / (SELECT n FROM baskets) AS support
FROM occurrences
WHERE len(products) > 1
GROUP BY products
