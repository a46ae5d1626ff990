SELECT strptime(left(file_name, 8), '%Y%m%d')::DATE AS export_date, file_name, line_no, line
FROM export_lines
WHERE file_name LIKE '%.CSV'
  AND left(file_name, 8) IN ('20161101','20161102','20161103','20161104','20161105','20161106',
                             '20161107','20161108','20161109','20161111','20161112','20161113',
                             '20161114','20161115','20161116')
