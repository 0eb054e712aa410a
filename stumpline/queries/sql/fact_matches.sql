-- uses: as_of=base_day facts_as_of
SELECT * FROM facts_as_of
