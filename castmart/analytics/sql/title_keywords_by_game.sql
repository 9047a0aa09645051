-- The ten title words that are most typical of each game.
WITH words AS (
    SELECT DISTINCT stream_id, game_id,
           unnest(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS word
    FROM streams_fct
    WHERE stream_id IS NOT NULL AND game_id <> ''
),
counted AS (
    SELECT game_id, word, count(*) AS game_documents,
           (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS all_documents
    FROM words
    WHERE length(word) > 1
    GROUP BY game_id, word
),
scored AS (
    SELECT *, game_documents * game_documents / all_documents AS score
    FROM counted
    WHERE game_documents >= 2
)
SELECT game_id,
       (row_number() OVER (PARTITION BY game_id ORDER BY score DESC, word))::INTEGER AS place,
       word, game_documents, all_documents, score
FROM scored
QUALIFY place <= 10
