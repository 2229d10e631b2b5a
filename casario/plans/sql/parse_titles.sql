-- uses: current_listings
WITH parts AS (
    SELECT listing_id,
        regexp_extract(title, '(?s)^(.*?)( for sale in | for rent in | for sale , | for rent , )(.*)$',
            ['what', 'separator', 'place']) AS sides,
        regexp_extract(sides['what'], '(?s)^(?:T(\d\d?) )?(.*)$', ['typology', 'kind']) AS dwelling,
        regexp_extract(sides['place'], '(?s)^(.*),([\s\v\x85\p{Z}]*\d[^,]*)$', ['street', 'door']) AS address,
        list_transform(
            [lower(dwelling['kind']), if(address['door'] <> '', address['street'], sides['place']), address['door']],
            lambda text: nullif(regexp_replace(text, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'), '')
        ) AS texts
    FROM current_listings
)
SELECT listing_id, texts[1] AS kind, try_cast(dwelling['typology'] AS INTEGER) AS typology, texts[2] AS street,
    texts[3] AS door
FROM parts
