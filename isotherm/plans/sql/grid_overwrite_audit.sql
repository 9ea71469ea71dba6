-- uses: points
SELECT path, variable, count(*) AS offered, count(*) FILTER (place = 1) AS won,
       count(*) FILTER (place > 1 AND grid_value = winner) AS lost_same,
       count(*) FILTER (place > 1 AND grid_value <> winner) AS lost_changed,
       max(abs(grid_value - winner)) FILTER (place > 1) AS max_change
FROM (
    SELECT *, row_number() OVER cell AS place, first_value(grid_value) OVER cell AS winner
    FROM points
    WINDOW cell AS (PARTITION BY date_unix, latitude, longitude, variable
                    ORDER BY path DESC, message_no DESC, point_no DESC)
)
GROUP BY path, variable
