SELECT delivery_id, count(*) AS total_rows,
       count(*) FILTER (company_id IS NULL OR created_at IS NULL OR least(company_id, location_id, user_id) <= 0)
           AS bad_rows,
       CASE
           WHEN declared_rows IS NULL THEN 'undeclared'
           WHEN declared_rows <> total_rows THEN 'wrong_count'
           WHEN bad_rows > 0 THEN 'bad_rows'
           ELSE 'published'
       END AS outcome
FROM usage_feed
LEFT JOIN deliveries USING (delivery_id)
GROUP BY delivery_id, declared_rows
