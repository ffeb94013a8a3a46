-- Each line of each regional export that has a header, split beside that header's names.
SELECT line.*, string_split(line.line_text, ';') AS parts,
    string_split(regexp_replace(header.line_text, '^\x{FEFF}', ''), ';') AS names
FROM regional_csv_lines AS line
JOIN regional_csv_lines AS header ON header.file_id = line.file_id AND header.line_no = 1
