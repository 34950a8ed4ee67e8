SELECT *, count(*) OVER (
              PARTITION BY crawl_id, endpoint ORDER BY epoch_us(fetched_at) RANGE 29999999 PRECEDING
          ) AS recent
FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_responses)
