SELECT *, unnest([
              'category_playlist_records', 'playlist_records', 'playlist_track_id_records',
              'track_artist_id_records', 'tracks_records', 'artists_records'
          ]) AS table_name
FROM crawl_runs ANTI JOIN found_faults USING (crawl_id)
