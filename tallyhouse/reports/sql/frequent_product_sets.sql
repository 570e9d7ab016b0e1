-- uses: basket_contents
WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT order_number) AS n FROM basket_contents
), occurrences AS (
    SELECT order_number, [product_number] AS items FROM basket_contents
    UNION ALL
    SELECT order_number, list_append(items, product_number)
    FROM occurrences JOIN basket_contents USING (order_number)
    WHERE product_number > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_number)
        >= (SELECT greatest(10, n / 10000) FROM baskets)
)
SELECT array_to_string(items, ',') AS products, len(items)::int AS set_size,
    count(*) AS order_count, count(*) / (SELECT n FROM baskets) AS support
FROM occurrences WHERE len(items) >= 2 GROUP BY items
