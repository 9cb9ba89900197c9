-- Reads loaded_customers in place of crm_cust_info.
-- Reads products_from_files in place of crm_prd_info.
-- Reads bronze_sales in place of crm_sales_details.
-- Reads loaded_demographics in place of erp_cust_az12.
-- Reads loaded_locations in place of erp_loc_a101.
-- Reads loaded_categories in place of erp_px_cat_g1v2.
SELECT date_trunc('month', order_date)::DATE AS order_month, country, category,
       count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM flat_sales
GROUP BY ALL
