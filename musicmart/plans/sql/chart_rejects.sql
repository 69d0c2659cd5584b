SELECT DISTINCT file_path, line_no, reason FROM {judged_chart_lines} WHERE reason IS NOT NULL
