SELECT * FROM utc_positions LEFT JOIN recorded_places USING (longitude, latitude)
