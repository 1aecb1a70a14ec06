SELECT found AS route_type, if(found IS NULL, 'Unknown', title) AS type_name, count(*) AS n_trips
FROM failed_trips LEFT JOIN (VALUES
    ('0', 'Tram/Streetcar/Light Rail'), ('1', 'Subway/Metro'), ('2', 'Rail'), ('3', 'Bus'), ('4', 'Ferry'),
    ('5', 'Cable Tram'), ('6', 'Aerial Lift'), ('7', 'Funicular'), ('11', 'Trolleybus'), ('12', 'Monorail')
) titles(listed, title) USING (listed)
GROUP BY ALL
