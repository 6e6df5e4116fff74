-- Two-word lines of top-level .txt relation files, lower-cased, numbered per file.
WITH k AS (SELECT file_path AS relation, line_no, line_id,
                  regexp_extract_all(lower(line), '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+') AS t
           FROM analogy_lines WHERE suffix(file_path, '.txt') AND NOT contains(file_path, '/'))
SELECT relation, row_number() OVER (PARTITION BY relation ORDER BY line_no, line_id) - 1 AS pair_idx,
       t[1] AS source, t[2] AS target, line_no
FROM k WHERE len(t) = 2
