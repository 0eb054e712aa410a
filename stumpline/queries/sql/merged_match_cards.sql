-- uses: cricket_matches=merge_matches cricket_score=merge_scores as_of=backlog_day cards_as_of
SELECT * FROM cards_as_of
