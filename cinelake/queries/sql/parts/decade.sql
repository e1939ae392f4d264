CAST(floor(@ / 10) * 10 AS INTEGER)
