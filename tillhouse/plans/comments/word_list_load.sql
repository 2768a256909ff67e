-- The distinct entries of the banned-word lists.
SELECT DISTINCT regexp_replace(entry, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS word
FROM (SELECT unnest(string_split_regex(body, '\r\n|,')) AS entry FROM word_files WHERE object_name LIKE '%.txt')
WHERE word <> ''
