-- uses: last_listings
SELECT * EXCLUDE (listing, position) FROM last_listings
