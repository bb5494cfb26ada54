SELECT 'v_monthly_kpis' AS view_name, count(*) AS row_count FROM v_monthly_kpis
UNION ALL SELECT 'v_category_performance', count(*) FROM v_category_performance
UNION ALL SELECT 'v_product_performance', count(*) FROM v_product_performance
UNION ALL SELECT 'v_store_region_performance', count(*) FROM v_store_region_performance
UNION ALL SELECT 'v_discount_impact', count(*) FROM v_discount_impact
UNION ALL SELECT 'v_customer_rfm', count(*) FROM v_customer_rfm
UNION ALL SELECT 'v_return_cancel_rates', count(*) FROM v_return_cancel_rates
UNION ALL SELECT 'v_payment_mix', count(*) FROM v_payment_mix
UNION ALL SELECT 'v_delivery_performance', count(*) FROM v_delivery_performance
