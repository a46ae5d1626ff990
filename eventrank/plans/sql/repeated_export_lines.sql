SELECT line, count(*) AS occurrences, count(DISTINCT file_name) AS files
FROM export_lines
WHERE line <> '' AND NOT contains(line, 'Actor1CountryCode')
GROUP BY line
HAVING count(*) > 1
