SELECT file_name, export_date, layout FROM export_files
WHERE file_name NOT IN (SELECT DISTINCT file_name FROM export_lines)
