WITH chosen AS (
    SELECT response_id, crawl_id, endpoint, resource_id, page_offset, fetched_at,
           json_extract(paging, '$.items[*]') AS elements, paging ->> '$.next' AS next,
           document ->> '$.snapshot_id' AS snapshot_id,
           try_cast(document ->> '$.followers.total' AS BIGINT) AS followers
    FROM judged_responses
    WHERE verdict = 'ok'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY crawl_id, endpoint, resource_id, page_offset)
), parted AS (
    SELECT *, string_split(array_to_string(string_split(split_part(next, '#', 1), '?')[2:], '?'), '&') AS parts
    FROM chosen
), valued AS (
    SELECT *, [part[8:] FOR part IN parts IF starts_with(part, 'offset=')][1] AS offset_text,
           [part[7:] FOR part IN parts IF starts_with(part, 'limit=')][1] AS limit_text
    FROM parted
)
SELECT *, len(elements)::INT AS size,
       regexp_full_match(offset_text, '[0-9]{1,9}') AND regexp_full_match(limit_text, '[0-9]{1,9}') AS is_readable,
       CASE WHEN is_readable THEN offset_text::INT END AS next_offset,
       CASE WHEN is_readable THEN limit_text::INT END AS next_limit,
       coalesce(next_offset > page_offset, false) AS is_sound,
       CASE endpoint WHEN 'category' THEN 'category' ELSE 'items' END AS next_endpoint
FROM valued
