-- uses: as_of=backlog_day earlier=cards_as_of later=merged_match_cards
SELECT if(match_id IN (SELECT match_id FROM earlier), 'update', 'insert') AS change_type, *
FROM (FROM later EXCEPT FROM earlier)
