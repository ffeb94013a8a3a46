-- Each site object of each valid weather response.
WITH listed AS (
    SELECT * EXCLUDE (body),
        if(json_valid(body), body, NULL)::JSON AS document,
        if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document]) AS sites
    FROM irradiance_payloads
)
SELECT * EXCLUDE (document, sites), unnest(sites) AS site, generate_subscripts(sites, 1)::INT AS site_no
FROM listed
