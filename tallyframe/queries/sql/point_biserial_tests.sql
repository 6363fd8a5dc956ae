SELECT * FROM @point_biserial
