-- uses: clean_postings
SELECT * FROM clean_postings
