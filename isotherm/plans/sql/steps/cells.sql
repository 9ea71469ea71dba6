-- uses: points
SELECT *
FROM points
QUALIFY row_number() OVER (
    PARTITION BY date_unix, latitude, longitude, variable
    ORDER BY path DESC, message_no DESC, point_no DESC) = 1
