WITH winners AS (
    SELECT * FROM route_edits
    WHERE route_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY route_code ORDER BY changed_at DESC, edit_id DESC) = 1
)
SELECT route_code, label_full, label_short, map_link, accuweather_station, edit_id FROM winners WHERE NOT deleted
UNION ALL
SELECT routes.*, NULL FROM routes ANTI JOIN winners USING (route_code)
