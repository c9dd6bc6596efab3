-- The classified captures of the main source.
-- uses: classified_captures
SELECT * FROM classified_captures WHERE source_platform = 'portal'
