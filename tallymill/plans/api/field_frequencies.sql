-- uses: sightings, sighted_fields
-- The field profile without its examples.
SELECT endpoint, field_name, json_type, count(*) AS n, 100 * count(*) / max(n_sightings) AS pct
FROM sighted_fields JOIN (SELECT endpoint, count(*) AS n_sightings FROM sightings GROUP BY ALL) USING (endpoint)
GROUP BY ALL
