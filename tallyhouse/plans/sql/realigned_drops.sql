-- The dropped files rewritten in the usual layout, with U+E000 for each comma inside a field.
WITH columns AS (
    SELECT ['slsordnum', 'slsprdkey', 'slscustid', 'slsorderdt', 'slsshipdt', 'slsduedt', 'slssales',
        'slsquantity', 'slsprice'] AS wanted
), layouts AS (
    SELECT file_name, wanted,
        if(len(string_split(line_text, ';')) > len(string_split(line_text, ',')), ';', ',') AS separator,
        [lower(regexp_replace(f, '[^A-Za-z]', '', 'g')) FOR f IN string_split(line_text, separator)]
            AS names
    FROM main.sales_drop_lines, columns WHERE line_no = 1
), lines AS (
    SELECT *, list_sort(names) = list_sort(wanted) AS has_header,
        string_split(regexp_replace(line_text, if(line_no = 1, '^\x{FEFF}|\r$', '\r$'), '', 'g'), separator)
            AS written
    FROM main.sales_drop_lines JOIN layouts USING (file_name)
)
SELECT file_name, arrived_at, line_no + (NOT has_header)::int AS line_no,
    separator = ';' OR names <> wanted AS is_recovered,
    array_to_string([replace(f, ',', chr(57344)) FOR f IN if(has_header AND len(written) = 9,
        [written[list_position(names, name)] FOR name IN wanted], written)], ',') AS line_text
FROM lines
