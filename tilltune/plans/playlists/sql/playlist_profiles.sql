WITH item_figures AS (
    SELECT doc_id, count(item_index) AS item_count, count(DISTINCT track_id) AS track_count,
           avg(popularity) AS avg_popularity, median(popularity::DOUBLE) AS median_popularity
    FROM document_items
    GROUP BY ALL
), artist_figures AS (
    SELECT doc_id, count(*) AS artists, first(artist_id ORDER BY items DESC, artist_id) AS top_artist_id
    FROM (SELECT doc_id, artist_id, count(DISTINCT item_index) AS items FROM document_credits GROUP BY ALL)
    WHERE artist_id IS NOT NULL
    GROUP BY ALL
)
SELECT playlist_id, followers, item_count, track_count, coalesce(artists, 0) AS artist_count, avg_popularity,
       median_popularity, top_artist_id
FROM newest_documents JOIN item_figures USING (doc_id) LEFT JOIN artist_figures USING (doc_id)
