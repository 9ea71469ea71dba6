-- The grid history without repeats, with null for NaN.
SELECT *, sqrt(u10 * u10 + v10 * v10) AS wind_speed, make_timestamp(date_unix * 1000000) AS moment
FROM (
    SELECT DISTINCT date_unix, latitude, longitude,
           if(isnan(u10), NULL, u10) AS u10, if(isnan(v10), NULL, v10) AS v10,
           if(isnan(t2m), NULL, t2m) AS t2m, if(isnan(msl), NULL, msl) AS msl,
           if(isnan(sp), NULL, sp) AS sp, if(isnan(ssrd), NULL, ssrd) AS ssrd,
           if(isnan(tcc), NULL, tcc) AS tcc
    FROM grid_history
)
