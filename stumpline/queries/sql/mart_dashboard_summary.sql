-- uses: facts=fact_matches headline_counts
SELECT * FROM headline_counts
