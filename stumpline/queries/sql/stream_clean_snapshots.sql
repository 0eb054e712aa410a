-- uses: responses=valid_documents listed_matches
SELECT * EXCLUDE (listing, position) FROM listed_matches
