WITH RECURSIVE nodes(response_id, path, node, is_member) AS (
    SELECT response_id, NULL::VARCHAR, document, false
    FROM judged_responses
    WHERE status = 200 AND json_type(document) = 'OBJECT'
    UNION ALL
    SELECT response_id,
           if(json_type(node) = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, child.key)),
           child.value, json_type(node) = 'OBJECT'
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT endpoint, path,
       CASE
           WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           WHEN json_type(node) = 'VARCHAR' THEN 'string'
           ELSE lower(coalesce(json_type(node), 'NULL'))
       END AS json_type,
       count(*) AS occurrences, count(DISTINCT response_id) AS responses, min(fetched_at) AS first_seen_at
FROM nodes JOIN (SELECT DISTINCT response_id, endpoint, fetched_at FROM api_responses) USING (response_id)
WHERE is_member
GROUP BY ALL
