-- uses: delivered_sales
SELECT * EXCLUDE feed FROM delivered_sales WHERE feed = 'sales_drop'
