SELECT d.*, v.versions FROM (SELECT DISTINCT * FROM hotels) d JOIN (SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM hotels) GROUP BY id HAVING count(*) >= 2) v ON d.id = v.id
