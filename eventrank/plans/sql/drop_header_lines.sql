SELECT file_name, line_no, line FROM export_lines
WHERE file_name LIKE '%.csv' AND NOT contains(line, 'Actor1CountryCode')
