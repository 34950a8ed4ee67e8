WITH parsed AS (
    SELECT *, try_strptime(added_at, '%Y-%m-%dT%H:%M:%SZ') AS added
    FROM newest_documents JOIN document_items USING (doc_id, playlist_id)
    WHERE track_id IS NOT NULL
)
SELECT CASE
           WHEN strftime(added, '%Y-%m-%dT%H:%M:%SZ') = added_at AND year(added) > 0
           THEN date_trunc('month', added)::DATE
       END AS added_month,
       album_type, count(*) AS additions, count(DISTINCT playlist_id) AS playlists,
       avg(popularity) AS avg_popularity
FROM parsed
GROUP BY ALL
