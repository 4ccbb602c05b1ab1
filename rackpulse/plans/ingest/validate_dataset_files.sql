SELECT file_name, (7 - min(list_count(positions)))::INTEGER AS missing_columns,
       count(status) AS data_lines,
       count(*) FILTER (status = 'incomplete') AS incomplete_lines,
       count(*) FILTER (status = 'bad_number') AS bad_number_lines,
       count(*) FILTER (status = 'good') AS good_lines,
       min(line_no) FILTER (status <> 'good') AS first_bad_line
FROM export_lines
GROUP BY file_name
