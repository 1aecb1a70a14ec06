SELECT * FROM layer_edges WHERE layer = 'province' QUALIFY feature_id = min(feature_id) OVER ()
