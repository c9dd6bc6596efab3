-- The relevant postings of the main source.
-- uses: relevant_winners
SELECT * FROM relevant_winners WHERE source_platform = 'portal'
