-- uses: facts=full_refresh headline_counts
SELECT * FROM headline_counts
