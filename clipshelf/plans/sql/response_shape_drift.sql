SELECT * FROM daily_shapes
