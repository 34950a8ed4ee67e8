SELECT response_id, resource_id,
       CASE WHEN json_valid(body) THEN (body ->> '$.followers.total')::BIGINT END AS followers
FROM api_responses
WHERE endpoint = 'playlist'
