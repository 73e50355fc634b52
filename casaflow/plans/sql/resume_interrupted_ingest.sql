-- uses: stream_ingest_files, audit_file_manifest
WITH outcomes AS (
    SELECT url,
        CASE WHEN load_state != 'pending' THEN 'skipped' WHEN file_state = 'ready' THEN 'ingested' ELSE 'refused' END
            AS outcome
    FROM audit_file_manifest
    WHERE entries > 0
)
SELECT *,
    (SELECT count(*) FROM stream_ingest_files f WHERE f.url = o.url AND outcome = 'ingested') AS rows_added,
    (SELECT count(*) FROM file_manifest m WHERE m.url = o.url AND (loaded OR outcome = 'ingested')) AS flagged_rows
FROM outcomes o
