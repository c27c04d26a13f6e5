SELECT f.*, w.total_delay, w.delay_category,
       (strftime(full_date, '%U')::INT + if(isodow(date_trunc('year', full_date)) = 7, 0, 1))
           AS week,
       quarter(full_date)::INT AS quarter, h.holiday_id
FROM stored_facts f
JOIN $wide_facts w USING (flight_id)
LEFT JOIN $recurring_holidays h ON month_day = strftime(full_date, '%m-%d')
