-- Reads crm_sales_delta in place of crm_sales_details.
SELECT * FROM silver_sales
