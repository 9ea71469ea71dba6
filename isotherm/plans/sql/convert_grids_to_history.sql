-- uses: converted
SELECT * FROM converted
