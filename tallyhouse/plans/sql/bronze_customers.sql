-- uses: delivered_customers checked_feeds
SELECT * FROM delivered_customers
WHERE (SELECT is_loadable FROM checked_feeds WHERE feed = 'cust_info')
