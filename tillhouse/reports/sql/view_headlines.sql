-- The keys and the leading measure of every row of the nine views.
SELECT view_name, key_1, key_2, key_3, measure::DECIMAL(24, 2) AS measure
FROM (
    SELECT 'v_monthly_kpis', month_start::TEXT, NULL, NULL, net_revenue FROM v_monthly_kpis
    UNION ALL
    SELECT 'v_category_performance', product_category, product_subcategory, NULL, net_revenue
    FROM v_category_performance
    UNION ALL
    SELECT 'v_product_performance', product_id, NULL, NULL, net_revenue FROM v_product_performance
    UNION ALL
    SELECT 'v_store_region_performance', store_id, NULL, NULL, net_revenue
    FROM v_store_region_performance
    UNION ALL
    SELECT 'v_discount_impact', discount_percentage::TEXT, NULL, NULL, net_revenue
    FROM v_discount_impact
    UNION ALL
    SELECT 'v_customer_rfm', customer_id, NULL, NULL, monetary FROM v_customer_rfm
    UNION ALL
    SELECT 'v_return_cancel_rates', product_category, country, region, returned_revenue
    FROM v_return_cancel_rates
    UNION ALL
    SELECT 'v_payment_mix', payment_method, sales_channel, NULL, net_revenue FROM v_payment_mix
    UNION ALL
    SELECT 'v_delivery_performance', shipping_method, NULL, NULL, avg_delivery_days
    FROM v_delivery_performance
) AS headlines (view_name, key_1, key_2, key_3, measure)
