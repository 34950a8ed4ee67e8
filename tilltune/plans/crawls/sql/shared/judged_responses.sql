SELECT *, CASE
              WHEN status IS NULL THEN 'no_answer'
              WHEN status <> 200 THEN 'http_error'
              WHEN document IS NULL THEN 'bad_json'
              WHEN json_type(paging, '$.items') = 'ARRAY' THEN 'ok'
              ELSE 'no_items'
          END AS verdict
FROM (
    SELECT *, CASE endpoint
                  WHEN 'category' THEN json_extract(document, '$.playlists')
                  WHEN 'playlist' THEN json_extract(document, '$.tracks')
                  WHEN 'items' THEN document
              END AS paging
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM api_responses)
)
