-- Accidents per non-null county as stored.
SELECT county, count(*) AS num_accidents FROM accident_raw
WHERE county IS NOT NULL GROUP BY county ORDER BY num_accidents DESC, county
