SELECT h.*, concat_ws(',', coalesce(h.name, ''), coalesce(h.address, ''), coalesce(h.city, ''), coalesce(h.country, '')) AS query FROM hotels h WHERE (h.latitude IS NULL OR h.longitude IS NULL OR contains(h.latitude, 'NA') OR contains(h.longitude, 'NA')) AND NOT EXISTS (SELECT 1 FROM geocodes g WHERE g.query = concat_ws(',', coalesce(h.name, ''), coalesce(h.address, ''), coalesce(h.city, ''), coalesce(h.country, '')))
