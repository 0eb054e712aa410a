-- uses: staged_matches=document_matches staged_scores=document_innings merged_match_cards
SELECT * FROM merged_match_cards
