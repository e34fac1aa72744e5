WITH parsed AS (
    SELECT page_id, is_page,
           translate(regexp_extract(url, '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path,
           -- Path and query, with the escapes of letters, digits and "-._~" decoded.
           coalesce(array_to_string([
               if(regexp_full_match(piece, '(?i)%(3[0-9]|[46][1-9a-f]|[57][0-9a]|2[de]|5f|7e)'), url_decode(piece), piece)
               FOR piece IN regexp_extract_all(regexp_extract(url, '://[^/?#]*([^#]*)', 1), '%[[:xdigit:]]{2}|%|[^%]+')
           ], ''), '') AS rest
    FROM (
        SELECT page_id, TRUE AS is_page, coalesce(url, '') AS url FROM pages
        UNION ALL
        SELECT NULL, FALSE, url FROM block_list
    )
), canonical AS (
    SELECT *,
           nullif(regexp_replace(regexp_replace(host, '(?s)^(.*@)?(www\.)?', ''), '\.?(:(80|443)?)?$', ''), '')
           || list_reduce(string_split(split_part(rest, '?', 1), '/'), lambda kept, segment: CASE
               WHEN segment = '..' THEN regexp_replace(kept, '/[^/]*$', '')
               WHEN segment IN ('', '.') THEN kept
               ELSE kept || '/' || segment
           END)
           || '?' || list_sort([
               parameter FOR parameter IN string_split(regexp_extract(rest, '(?s)\?(.*)', 1), '&')
               IF NOT regexp_matches(parameter, '(?i)^$|^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)')
           ])::VARCHAR AS address
    FROM parsed
), judged AS (
    SELECT *, coalesce(address IN (SELECT address FROM canonical WHERE NOT is_page), FALSE) AS listed
    FROM canonical
    WHERE is_page
), rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule,
       coalesce(r.verdict, if(listed, 'block', 'allow')) AS verdict, listed
FROM judged p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
