-- The segment of each of the 125 combinations of scores.
SELECT range // 25 + 1 AS r_score, range // 5 % 5 + 1 AS f_score, range % 5 + 1 AS m_score,
       concat(r_score, f_score, m_score) AS code,
       CASE WHEN code SIMILAR TO '[45][45][45]' THEN 'Champions'
            WHEN code SIMILAR TO '[345][345].' THEN 'Loyal'
            WHEN code SIMILAR TO '[45][12].' THEN 'New / Promising'
            WHEN code SIMILAR TO '[12][45].' THEN 'At Risk'
            WHEN code SIMILAR TO '[12][12].' THEN 'Lost'
            ELSE 'Needs Attention' END AS rfm_segment
FROM range(125)
