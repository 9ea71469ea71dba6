-- uses: payloads
SELECT response_id, day_of_year, local_hour, ssrd FROM payloads WHERE ssrd IS NOT NULL
