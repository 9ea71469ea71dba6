-- uses: readings
SELECT city,
       if(wind_speed < 0.5, -1, floor(fmod(wind_deg + 11.25, 360) / 22.5))::INTEGER AS sector,
       len(list_filter([0.5, 2, 5, 10], lambda bound: bound <= wind_speed))::INTEGER AS speed_class,
       count(*) AS hours, count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM readings
WHERE wind_speed IS NOT NULL AND wind_deg IS NOT NULL
GROUP BY 1, 2, 3
