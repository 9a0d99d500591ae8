-- The source table after the upsert, without its ids.
WITH offers AS (
    SELECT *, row_number() OVER (PARTITION BY source_code ORDER BY delivered_at, delivery_id) AS offer_no,
           count(*) OVER (PARTITION BY source_code) AS n_offers
    FROM deliveries
    WHERE kind = 'market' AND source_name IS NOT NULL AND edition IS NOT NULL AND survey_year IS NOT NULL
), described AS (
    (FROM stored_sources QUALIFY row_number() OVER (PARTITION BY source_code ORDER BY id) = 1)
    UNION ALL BY NAME
    (FROM offers ANTI JOIN stored_sources USING (source_code) WHERE offer_no = 1)
)
SELECT source_code, d.source_name, d.edition, d.survey_year, d.n_talent, d.n_employers, d.n_markets, d.publication_url,
       if(o.delivery_id IS NULL, d.notes, o.notes) AS notes,
       CASE WHEN id IS NULL THEN 'inserted' WHEN o.delivery_id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM described d LEFT JOIN (FROM offers WHERE offer_no = n_offers) o USING (source_code)
