SELECT customer_id, net_profit, rank() OVER (ORDER BY net_profit DESC) AS profit_rank,
       row_number() OVER best_first AS position, sum(net_profit) OVER best_first AS running_profit,
       100 * running_profit / nullif(sum(net_profit) OVER (), 0) AS running_share_pct,
       (ntile(10) OVER best_first)::INT AS decile
FROM (SELECT customer_id, ifnull(sum(profit), 0) AS net_profit FROM net_lines GROUP BY ALL)
WINDOW best_first AS (ORDER BY net_profit DESC, customer_id)
