SELECT discount_percentage, count(*) AS transactions, sum(quantity)::BIGINT AS units_sold,
       round((units_sold / transactions)::DECIMAL(30, 9), 2) AS avg_units_per_txn,
       sum(sales_amount) AS net_revenue, sum(profit) AS net_profit,
       round(try_cast(100 * net_profit / net_revenue AS DECIMAL(30, 9)), 2) AS profit_margin_pct,
       round(avg(profit)::DECIMAL(30, 9), 2) AS avg_profit_per_txn,
       count(*) FILTER (profit < 0) AS loss_making_txns,
       round((100 * loss_making_txns / transactions)::DECIMAL(30, 9), 2) AS loss_making_pct
FROM net_lines
GROUP BY ALL
