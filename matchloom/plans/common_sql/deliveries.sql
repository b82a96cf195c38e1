-- Every delivery once. match_id is null if it is unreadable.
SELECT
    id AS delivery_id,
    received_at,
    found_via,
    game,
    CASE WHEN json_type(game, '$.match_id') = 'VARCHAR' THEN game ->> '$.match_id' END AS match_id,
    CASE WHEN json_type(game, '$.game_version') = 'VARCHAR' THEN game ->> '$.game_version' END AS game_version,
    CASE WHEN json_type(game, '$.game_creation') LIKE '%INT' THEN TRY_CAST(game ->> '$.game_creation' AS BIGINT) END
        AS game_creation,
    CASE WHEN json_type(game, '$.game_duration') LIKE '%INT' THEN TRY_CAST(game ->> '$.game_duration' AS INTEGER) END
        AS game_duration,
    CASE WHEN json_type(game, '$.team_100_win') LIKE '%INT' THEN TRY_CAST(game ->> '$.team_100_win' AS SMALLINT) END
        AS team_100_win
FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS game FROM match_feed)
