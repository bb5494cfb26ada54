SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date,
       year(full_date)::INT AS year, quarter(full_date)::INT AS quarter,
       month(full_date)::INT AS month, monthname(full_date) AS month_name,
       strftime(full_date, '%Y-%m') AS year_month, make_date(year, month, 1) AS month_start,
       week(full_date)::INT AS iso_week, day(full_date)::INT AS day_of_month,
       isodow(full_date)::INT AS weekday_num, dayname(full_date) AS weekday_name,
       weekday_num > 5 AS is_weekend
FROM (SELECT range::DATE AS full_date
    FROM range(DATE '2022-01-01', DATE '2026-01-01', INTERVAL 1 DAY))
