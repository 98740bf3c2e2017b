-- The refresh returns its stored radar grid.
SELECT * FROM ({radar_grid})
