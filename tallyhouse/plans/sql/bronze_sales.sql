-- uses: delivered_sales checked_feeds
SELECT * EXCLUDE (feed, file_name) FROM delivered_sales
WHERE feed IN (SELECT feed FROM checked_feeds WHERE is_loadable)
