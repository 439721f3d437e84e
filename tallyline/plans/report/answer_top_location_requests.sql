SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, location_id)::INTEGER AS place,
       location_id, count(*) AS total_count
FROM (SELECT DISTINCT * FROM report_requests)
JOIN usage_events USING (company_id)
WHERE location_id IS NOT NULL
  AND created_at IS NOT NULL
  AND coalesce(created_at::DATE >= first_date, true)
  AND coalesce(created_at::DATE <= last_date, true)
GROUP BY request_id, top_n, location_id
QUALIFY place <= coalesce(top_n, 20)
