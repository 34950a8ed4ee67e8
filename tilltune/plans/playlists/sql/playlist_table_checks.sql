WITH table_keys(table_name, crawl_id, first_key, second_key) AS (
    SELECT 'category_playlist_records', crawl_id, id, '' FROM playlist_listings
    UNION ALL
    SELECT 'playlist_records', crawl_id, id, '' FROM playlist_docs
    UNION ALL
    SELECT 'playlist_track_id_records', crawl_id, playlist_id, track_id FROM document_items
    UNION ALL
    SELECT 'track_artist_id_records', crawl_id, artist_id, track_id FROM document_credits
    UNION ALL
    SELECT 'tracks_records', crawl_id, track_id, ''
    FROM document_items GROUP BY crawl_id, track_id, album_type, name, popularity, uri
    UNION ALL
    SELECT 'artists_records', crawl_id, artist_id, ''
    FROM document_credits GROUP BY crawl_id, artist_id, artist_name
), counted AS (
    SELECT table_name, first_key IS NULL OR second_key IS NULL AS has_null, count(crawl_id) AS copies
    FROM unnest([
        'category_playlist_records', 'playlist_records', 'playlist_track_id_records',
        'track_artist_id_records', 'tracks_records', 'artists_records'
    ]) AS six(table_name)
    LEFT JOIN table_keys USING (table_name)
    GROUP BY table_name, crawl_id, first_key, second_key
)
SELECT table_name, 'null_key' AS check_name, sum(copies)::BIGINT AS row_count,
       sum(copies * has_null::INT)::BIGINT AS failures
FROM counted GROUP BY ALL
UNION ALL
SELECT table_name, 'repeated_key', sum(copies)::BIGINT, count(*) FILTER (copies > 1 AND NOT has_null)
FROM counted GROUP BY ALL
UNION ALL
SELECT 'category_playlist_records', 'not_fetched', count(*), count(l.id) - count(d.id)
FROM playlist_listings l
LEFT JOIN (SELECT DISTINCT crawl_id, id FROM playlist_docs) d ON d.crawl_id = l.crawl_id AND d.id = l.id
