SELECT s.* FROM schedule_speeds s JOIN routes USING (route_id) WHERE route_type = '3' AND speed_kmh > 50
