-- uses: extracted
SELECT * FROM extracted
