-- uses: cricket_matches=ingest_polls_to_matches cricket_score=ingest_polls_to_scores as_of=backlog_day cards_as_of
SELECT * FROM cards_as_of
