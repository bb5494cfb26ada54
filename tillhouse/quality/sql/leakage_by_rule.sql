WITH findings AS (
    SELECT clean.store_id,
           reported.sales_amount - round(reported.quantity::DECIMAL(20, 0) * reported.unit_price
               * (100 - reported.discount_percentage) * 0.01, 2) AS as_keyed_in,
           unnest(['bad_quantity', 'bad_discount', 'sales_recomputed', 'profit_recomputed',
                   'unresolved_amount']) AS rule,
           unnest([is_bad_qty, is_bad_disc, clean.sales_amount <> reported.sales_amount,
                   clean.profit <> reported.profit, clean.is_unresolved_amount]) AS is_met,
           unnest([as_keyed_in, as_keyed_in, clean.sales_amount - reported.sales_amount,
                   clean.profit - reported.profit, reported.sales_amount - calc_amount]) AS gap
    FROM line_findings
)
SELECT store_id, rule, count(*) AS line_count, sum(ifnull(gap, 0)) AS net_gap,
       sum(abs(ifnull(gap, 0))) AS absolute_gap
FROM findings
WHERE is_met
GROUP BY ALL
