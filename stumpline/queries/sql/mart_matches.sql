-- uses: as_of=base_day cards_as_of
SELECT * FROM cards_as_of
