WITH buyers AS (
    SELECT count(DISTINCT full_date) AS visits, sum(sales_amount) AS spent, sum(profit) AS earned,
           2 * count(*) FILTER (discount_percentage >= 20) > count(*) AS is_deal_seeker
    FROM net_lines
    WHERE sales_amount + profit IS NOT NULL
    GROUP BY customer_id
)
SELECT visits > 1 AS is_repeat, is_deal_seeker,
       spent > 0 AND 100 * earned >= 16 * spent AS is_high_margin, count(*) AS customers,
       100 * count(*) / (SELECT count(*) FROM buyers) AS customer_pct,
       sum(visits)::BIGINT AS orders, sum(spent) AS net_revenue, sum(earned) AS net_profit
FROM buyers
GROUP BY is_repeat, is_deal_seeker, is_high_margin
