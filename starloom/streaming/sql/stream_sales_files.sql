-- Reads bronze_sales in place of crm_sales_details.
SELECT * FROM silver_sales
