-- uses: delivered_products checked_feeds
SELECT * FROM delivered_products
WHERE (SELECT is_loadable FROM checked_feeds WHERE feed = 'prd_info')
