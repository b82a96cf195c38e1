-- uses: individuals
WITH RECURSIVE reached (puuid, depth) USING KEY (puuid) AS (
    SELECT DISTINCT puuid, 0 FROM individuals SEMI JOIN collection_progress USING (puuid)
    UNION ALL
    SELECT DISTINCT neighbour.puuid, depth + 1
    FROM reached
    JOIN individuals known ON known.puuid = reached.puuid
    JOIN individuals neighbour ON neighbour.match_id = known.match_id
    WHERE neighbour.puuid NOT IN (SELECT puuid FROM recurring.reached)
)
SELECT puuid, depth FROM (SELECT DISTINCT puuid FROM individuals) LEFT JOIN reached USING (puuid)
