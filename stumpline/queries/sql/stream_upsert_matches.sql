-- uses: ingest_polls_to_matches
SELECT * FROM ingest_polls_to_matches
