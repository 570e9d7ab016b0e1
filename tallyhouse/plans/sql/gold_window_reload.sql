-- The same totals as a full build from the restated sales.
-- uses: crm_sales_details=restated_sales gold_load_all
SELECT * FROM gold_load_all
