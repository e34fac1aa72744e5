-- uses: locker_sheets_clean
SELECT * FROM (
    SELECT locker_stat_id, coalesce(o.district, u.district) AS district,
        coalesce(o.facility_name, u.facility_name) AS facility_name,
        CASE WHEN u.sheet IS NULL THEN 'occupancy_only' WHEN o.sheet IS NULL THEN 'usage_only'
            ELSE 'both' END AS presence,
        if(presence = 'both', o.operation_status IS DISTINCT FROM u.operation_status, NULL) AS status_differs,
        if(presence = 'both', ifnull(o.installed_year, 0) != ifnull(u.installed_year, 0), NULL)
            AS installed_year_differs,
        if(presence = 'both', ifnull(o.removed_year, 0) != ifnull(u.removed_year, 0), NULL) AS removed_year_differs,
        if(presence = 'both', ifnull(o.locker_count, 0) != ifnull(u.locker_count, 0), NULL) AS locker_count_differs
    FROM (FROM locker_sheets_clean WHERE sheet = 'occupancy') o
    FULL JOIN (FROM locker_sheets_clean WHERE sheet = 'usage') u USING (locker_stat_id)
)
WHERE presence != 'both' OR status_differs OR installed_year_differs OR removed_year_differs OR locker_count_differs
