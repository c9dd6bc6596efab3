-- uses: employer_trends
SELECT * FROM employer_trends
