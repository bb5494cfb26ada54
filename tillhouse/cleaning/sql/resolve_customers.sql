WITH identities AS (
    SELECT customer_id, max(customer_name) AS name,
           list(lower(trim(customer_gender, ' '))) AS genders
    FROM dedup_transactions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), ages AS (
    SELECT customer_id, count(DISTINCT age) AS different,
           first(age ORDER BY NOT is_plausible, -line_count, last_seen DESC NULLS FIRST, age)
               AS best
    FROM customer_age_claims
    GROUP BY customer_id
)
SELECT customer_id,
       coalesce(name, 'Unknown Customer') AS customer_name,
       CASE WHEN list_has_any(genders, ['non binary', 'non-binary']) THEN 'Non-Binary'
            WHEN list_contains(genders, 'male') THEN 'Male'
            WHEN list_contains(genders, 'female') THEN 'Female'
            ELSE 'Unknown' END AS customer_gender,
       best AS customer_age,
       coalesce(different, 0) AS distinct_ages
FROM identities LEFT JOIN ages USING (customer_id)
