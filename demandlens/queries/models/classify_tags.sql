SELECT bridge.*, keyword, coalesce(technology, 'other') AS technology, coalesce(tech_group, 'other') AS tech_group
FROM bridge LEFT JOIN entries ON contains(lower(category), lower(keyword))
