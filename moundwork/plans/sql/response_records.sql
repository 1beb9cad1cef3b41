-- Every non-empty line of every response, numbered from 1, with its unquoted fields.
WITH texts AS (
    SELECT
        response_id,
        list_filter(
            regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
            lambda line: line <> ''
        ) AS lines
    FROM feed_responses
), numbered AS (
    SELECT response_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM texts
)
SELECT
    response_id,
    line_number,
    (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS unclosed,
    list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1),
        lambda field: nullif(
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''
        )
    ) AS fields
FROM numbered
