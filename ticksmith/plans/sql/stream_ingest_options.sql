-- The streamed raw snapshots end equal to the batch chain ingest.
SELECT * FROM {{ingest_options}}
