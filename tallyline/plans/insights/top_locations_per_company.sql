SELECT company_id,
       row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, location_id)::INTEGER AS place,
       location_id, count(*) AS total_count, count(*) / sum(count(*)) OVER (PARTITION BY company_id) AS company_share
FROM usage_events
WHERE location_id IS NOT NULL
GROUP BY company_id, location_id
QUALIFY place <= 3
