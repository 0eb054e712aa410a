-- uses: ingest_polls_to_scores
SELECT * FROM ingest_polls_to_scores
