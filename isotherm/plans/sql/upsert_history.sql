-- uses: history, converted
SELECT * EXCLUDE (stored),
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM [u10, v10, t2m, msl, sp, ssrd, tcc] THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM (
    SELECT date_unix, latitude, longitude,
           coalesce(n.u10, h.u10) AS u10, coalesce(n.v10, h.v10) AS v10,
           coalesce(n.t2m, h.t2m) AS t2m, coalesce(n.msl, h.msl) AS msl, coalesce(n.sp, h.sp) AS sp,
           coalesce(n.ssrd, h.ssrd) AS ssrd, coalesce(n.tcc, h.tcc) AS tcc, stored
    FROM (SELECT *, [u10, v10, t2m, msl, sp, ssrd, tcc] AS stored FROM history) h
    FULL JOIN converted n USING (date_unix, latitude, longitude)
)
