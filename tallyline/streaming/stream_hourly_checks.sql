SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS total_rows,
       count(*) - count(company_id) AS null_companies, count(*) - count(created_at) AS null_times,
       count(*) FILTER (least(company_id, location_id, user_id) <= 0) AS bad_ids,
       null_companies + null_times + bad_ids = 0 AS success
FROM usage_feed
GROUP BY hour_start
