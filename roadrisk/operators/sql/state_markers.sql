-- State centroids with their code and accident count, for states with accidents.
WITH c AS (SELECT pos AS id, split_part(name, ',', 1) AS name, lat, lng FROM state_centroids),
n AS (SELECT state, count(*) AS num_accidents FROM accident_raw GROUP BY state)
SELECT c.id, c.name, c.lat, c.lng, k.abbreviation AS state, n.num_accidents
FROM c JOIN state_codes k ON k.state = c.name JOIN n ON n.state = k.abbreviation
ORDER BY c.id
