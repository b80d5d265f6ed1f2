-- Archives whose bytes equal another archive's, with the group's first archive.
WITH a AS (
    SELECT path, modified, content,
           first_value(path) OVER (PARTITION BY content ORDER BY modified, path) AS same_as,
           COUNT(*) OVER (PARTITION BY content) AS copies
    FROM archives
    WHERE octet_length(content) > 0
)
SELECT path, same_as, copies FROM a WHERE copies >= 2
