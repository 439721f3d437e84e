SELECT * EXCLUDE received_at,
       concat_ws(',', if(company_id IS NULL, 'company_null', NULL), if(created_at IS NULL, 'time_null', NULL),
                 if(company_id <= 0, 'company_range', NULL), if(location_id <= 0, 'location_range', NULL),
                 if(user_id <= 0, 'user_range', NULL)) AS reasons
FROM usage_feed
WHERE reasons <> ''
