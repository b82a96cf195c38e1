SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + CAST('0b' || bits[start:start + 4] AS INTEGER)]
            FOR start IN generate_series(1, 160, 5)
        ],
        ''
    ) AS payload_digest,
    CASE WHEN place = 1 THEN 'response' ELSE 'revisit' END AS record_type,
    CASE WHEN place > 1 THEN first_id END AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
        row_number() OVER (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST) AS place
    FROM pages
)
