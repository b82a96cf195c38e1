-- The entries of the four lists of every readable delivery, with the fields that have the right type.
-- uses: deliveries
WITH listed AS (
    SELECT match_id, delivery_id, list_name, json_extract(game -> list_name, '$[*]') AS items
    FROM deliveries, (VALUES ('teams'), ('players'), ('events'), ('frames')) lists(list_name)
    WHERE match_id IS NOT NULL
),
entries AS (
    SELECT match_id, delivery_id, list_name, generate_subscripts(items, 1) AS entry_no, unnest(items) AS entry
    FROM listed
),
typed AS (
    SELECT
        * EXCLUDE (entry),
        list_transform(
            ['team_id', 'champion_id', 'timestamp_ms', 'minute', 'gold', 'level', 'xp', 'cs'],
            lambda name: CASE WHEN json_type(entry -> name) LIKE '%INT' THEN entry ->> name END
        ) AS numbers,
        list_transform(
            ['position', 'puuid', 'event_type'],
            lambda name: CASE WHEN json_type(entry -> name) = 'VARCHAR' THEN entry ->> name END
        ) AS texts
    FROM entries
)
SELECT
    * EXCLUDE (numbers, texts),
    TRY_CAST(numbers[1] AS INTEGER) AS team_id,
    TRY_CAST(numbers[2] AS BIGINT) AS champion_id,
    TRY_CAST(numbers[3] AS INTEGER) AS timestamp_ms,
    TRY_CAST(numbers[4] AS INTEGER) AS minute,
    TRY_CAST(numbers[5:8] AS INTEGER[]) AS metrics,
    texts[1] AS position,
    texts[2] AS puuid,
    texts[3] AS event_type
FROM typed
