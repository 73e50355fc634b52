-- uses: stream_ingest_files
FROM property_history
UNION ALL
SELECT * EXCLUDE (url) FROM stream_ingest_files WHERE url IN (SELECT url FROM file_manifest WHERE NOT loaded)
