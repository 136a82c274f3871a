SELECT * FROM hotels WHERE (latitude IS NULL OR longitude IS NULL OR contains(latitude, 'NA') OR contains(longitude, 'NA'))
