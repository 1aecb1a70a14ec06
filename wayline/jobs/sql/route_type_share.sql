SELECT name, count(*) AS qty, floor(10000 * count(*) / (SELECT count(*) FROM routes) + 0.5) / 100 AS perc
FROM routes JOIN (VALUES
    ('0', 'streetcar'), ('1', 'subway'), ('2', 'rail'), ('3', 'bus'), ('4', 'ferry'), ('5', 'cable tram'),
    ('6', 'aerial'), ('7', 'funicular'), ('11', 'trolley'), ('12', 'monorrail')
) kinds(route_type, name) USING (route_type)
GROUP BY name
