WITH categories AS (
    SELECT category_id, list(DISTINCT track_id) AS ids FROM category_tracks GROUP BY ALL
)
SELECT a.category_id AS category_a, b.category_id AS category_b,
       len(list_intersect(a.ids, b.ids)) AS shared_tracks, len(a.ids) - shared_tracks AS only_a,
       len(b.ids) - shared_tracks AS only_b, shared_tracks / (shared_tracks + only_a + only_b) AS similarity
FROM categories a JOIN categories b ON a.category_id < b.category_id
